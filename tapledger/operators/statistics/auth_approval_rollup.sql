WITH outcomes AS (
    SELECT oper_id, brand, timestmp::DATE AS day, CASE
        WHEN resp_code = 0 THEN 'approved' WHEN lower(resp_type) = 'temp_fail' THEN 'temp_failed'
        WHEN resp_code IS NOT NULL THEN 'declined'
    END AS outcome
    FROM auth_tx
)
SELECT
    (3 - grouping(oper_id) - grouping(brand) - grouping(day))::INT AS level, oper_id, brand, day,
    count(*) AS n_auths,
    count(*) FILTER (WHERE outcome = 'approved') AS n_approved,
    count(*) FILTER (WHERE outcome = 'temp_failed') AS n_temp_failed,
    count(*) FILTER (WHERE outcome = 'declined') AS n_declined,
    n_approved / n_auths AS approval_rate
FROM outcomes
GROUP BY ROLLUP (oper_id, brand, day)
HAVING count(*) > 0
