WITH targets AS (
    SELECT c.*, operid AS oper_id, section AS code FROM monitor_config c WHERE operid IS NOT NULL
    UNION ALL
    SELECT c.*, oper_id, code FROM monitor_config c JOIN operators ON type = opertype WHERE operid IS NULL
), counted AS (
    SELECT section, oper_id, code, (
        SELECT count(*) FROM tap_temp q
        WHERE q.oper_id = t.oper_id AND q.server_dttm < TIMESTAMP '2025-03-12 12:00:00' - to_minutes(t.tap_age_minutes)
    ) AS n_waiting, mintaps
    FROM targets t WHERE tap_enabled = 'True'
)
SELECT
    *,
    CASE WHEN n_waiting > mintaps THEN 'backlog' ELSE 'ok' END AS finding,
    CASE WHEN n_waiting > mintaps THEN 2 ELSE 0 END AS severity
FROM counted
