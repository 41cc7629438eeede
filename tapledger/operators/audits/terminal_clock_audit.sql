WITH judged AS (
    SELECT DISTINCT
        *, term_dttm > server_dttm + INTERVAL 1 MINUTE AS is_ahead,
        term_dttm < server_dttm - INTERVAL 365 DAYS AS is_reset
    FROM tap WHERE oper_id IS NOT NULL AND term_id IS NOT NULL
)
SELECT
    oper_id, term_id, count(*) FILTER (WHERE is_ahead) AS n_ahead, count(*) FILTER (WHERE is_reset) AS n_reset,
    min(server_dttm) AS first_dttm, max(server_dttm) AS last_dttm
FROM judged
WHERE is_ahead OR is_reset
GROUP BY ALL
