WITH failures AS (
    SELECT *, timestmp > lag(timestmp) OVER (PARTITION BY oper_id, resp_code ORDER BY timestmp)
        + INTERVAL 10 MINUTES AS gap
    FROM auth_tx
    WHERE lower(resp_type) = 'temp_fail' AND oper_id IS NOT NULL AND timestmp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap) OVER (PARTITION BY oper_id, resp_code ORDER BY timestmp) AS burst
    FROM failures
)
SELECT
    oper_id, resp_code, min(timestmp) AS started, max(timestmp) AS ended, count(*) AS n_failures,
    count(DISTINCT lower(token)) AS n_cards, count(DISTINCT pay_window_id) AS n_windows
FROM numbered
GROUP BY oper_id, resp_code, burst
HAVING count(*) > 10
