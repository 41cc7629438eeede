WITH targets AS (
    SELECT c.*, operid AS oper_id FROM monitor_config c WHERE operid IS NOT NULL
    UNION ALL
    SELECT c.*, oper_id FROM monitor_config c JOIN operators ON type = opertype WHERE operid IS NULL
), waiting AS (
    SELECT oper_id, min(server_dttm) AS since FROM tap_temp
    WHERE tapid IS NOT NULL AND tapid NOT IN (SELECT tapid FROM tap)
    GROUP BY oper_id, tapid
)
SELECT
    section, t.oper_id, count(since) AS n_waiting, min(since) AS oldest_dttm,
    CASE WHEN count(since) > mintaps THEN 2 ELSE 0 END AS severity
FROM targets t
LEFT JOIN waiting w ON w.oper_id = t.oper_id AND since < TIMESTAMP '2025-03-12 14:30:00' - to_minutes(tap_age_minutes)
WHERE tap_enabled = 'True'
GROUP BY section, t.oper_id, mintaps
