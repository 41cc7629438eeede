WITH checks AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-11', TIMESTAMP '2025-03-12 14:00:00', INTERVAL 10 MINUTES)) AS dttm
), targets AS (
    SELECT section, coalesce(operid, oper_id) AS oper_id, tap_age_minutes, mintaps
    FROM monitor_config LEFT JOIN operators ON operid IS NULL AND type = opertype
    WHERE tap_enabled = 'True' AND coalesce(operid, oper_id) IS NOT NULL
), excesses AS (
    SELECT 'temp_fail' AS check_name, NULL AS section, oper_id, resp_code, dttm, count(*) AS n
    FROM auth_tx JOIN operators USING (oper_id)
    JOIN checks ON timestmp BETWEEN dttm - INTERVAL 2 HOURS AND dttm
    WHERE lower(resp_type) = 'temp_fail' AND lower(entity_type) = 'operator'
    GROUP BY oper_id, resp_code, dttm
    HAVING count(*) > 10
    UNION ALL
    SELECT 'tap_backlog', section, t.oper_id, NULL, dttm, count(server_dttm)
    FROM targets t CROSS JOIN checks
    LEFT JOIN tap_temp q ON q.oper_id = t.oper_id AND server_dttm < dttm - to_minutes(tap_age_minutes)
    GROUP BY section, t.oper_id, mintaps, dttm
    HAVING count(server_dttm) > mintaps
), in_series AS (
    SELECT *, dttm - to_minutes(
        10 * row_number() OVER (PARTITION BY check_name, section, oper_id, resp_code ORDER BY dttm)
    ) AS series
    FROM excesses
)
SELECT
    check_name, section, oper_id, resp_code, min(dttm) AS raised_dttm,
    CASE WHEN max(dttm) < TIMESTAMP '2025-03-12 14:00:00' THEN max(dttm) + INTERVAL 10 MINUTES END AS cleared_dttm,
    max(n) AS peak
FROM in_series
GROUP BY check_name, section, oper_id, resp_code, series
