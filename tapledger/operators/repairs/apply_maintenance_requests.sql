WITH versions AS (
    SELECT unnest(range(5))::INTEGER AS version
), lists AS (
    SELECT DISTINCT
        folder, oper_id, lower(regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS card
    FROM file_lines SEMI JOIN operators USING (oper_id)
    WHERE card <> ''
), logged AS (
    SELECT 0 AS since, oper_id, lower(token) AS card, dttm, type FROM stoplist_inc
    UNION ALL
    SELECT 1, oper_id, card, TIMESTAMP '2025-03-12 14:30:00', 1 FROM lists WHERE folder = 'deny_add'
    UNION ALL
    SELECT 4, oper_id, card, TIMESTAMP '2025-03-12 14:40:00', 2 FROM lists WHERE folder = 'deny_remove'
), by_card AS (
    SELECT
        version, oper_id, count(*) AS n_rows,
        card IS NOT NULL AND arg_max(type, (dttm, type)) FILTER (dttm IS NOT NULL AND type IN (1, 2)) = 1 AS denied
    FROM versions JOIN logged ON since <= version
    GROUP BY version, oper_id, card
), logs AS (
    SELECT version, oper_id, sum(n_rows) AS n_log_rows, count(*) FILTER (denied) AS n_denied FROM by_card GROUP BY ALL
), staged AS (
    SELECT version, w.oper_id, CASE
        WHEN version >= 2 AND lower(stage) <> 'open' AND card IS NOT NULL THEN 'closed'
        WHEN version >= 3 AND lower(stage) = 'open' AND code = 'VELDRO' THEN 'closed'
        ELSE lower(stage)
    END AS stage
    FROM versions CROSS JOIN pay_window w JOIN operators USING (oper_id)
    LEFT JOIN lists l ON folder = 'close_windows' AND l.oper_id = w.oper_id AND card = lower(token)
), windows AS (
    SELECT version, oper_id, count(*) FILTER (stage = 'open') AS n_open, count(*) FILTER (stage = 'closed') AS n_closed
    FROM staged
    GROUP BY version, oper_id
)
SELECT
    version, oper_id, coalesce(n_log_rows, 0) AS n_log_rows, coalesce(n_denied, 0) AS n_denied,
    coalesce(n_open, 0) AS n_open, coalesce(n_closed, 0) AS n_closed
FROM versions CROSS JOIN operators
LEFT JOIN logs USING (version, oper_id) LEFT JOIN windows USING (version, oper_id)
