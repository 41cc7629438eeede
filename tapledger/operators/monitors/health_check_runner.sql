WITH targets AS (
    SELECT c.*, operid AS oper_id FROM monitor_config c WHERE operid IS NOT NULL
    UNION ALL
    SELECT c.*, oper_id FROM monitor_config c JOIN operators ON type = opertype WHERE operid IS NULL
), stages AS (
    SELECT
        oper_id,
        first(lower(clearing_stage) ORDER BY cld_id) FILTER (WHERE NOT contains(lower(cld_id), 'payment')) AS clearing,
        first(lower(clearing_stage) ORDER BY cld_id) FILTER (WHERE contains(lower(cld_id), 'payment')) AS payment
    FROM clearing_day WHERE business_date = '2025-03-11' GROUP BY oper_id
), checks(check_name, n_critical) AS (
    SELECT 'clearing', count(*) FROM targets LEFT JOIN stages USING (oper_id)
    WHERE clearing_enabled = 'True' AND from_hour < 12 AND to_hour > 12 AND (
        clearing IS NULL OR payment IS NULL
        OR operid IS NOT NULL AND (payment = 'failed' OR payment = 'tosend' AND escalate_payment_tosend)
    )
    UNION ALL
    SELECT 'tap_backlog', count(*) FROM targets t
    WHERE tap_enabled = 'True' AND mintaps < (
        SELECT count(*) FROM tap_temp q
        WHERE q.oper_id = t.oper_id AND q.server_dttm < TIMESTAMP '2025-03-12 12:00:00' - to_minutes(t.tap_age_minutes)
    )
)
SELECT *, CASE WHEN n_critical > 0 THEN 2 ELSE 0 END AS status FROM checks
UNION ALL
SELECT 'overall', sum(n_critical)::BIGINT, CASE WHEN sum(n_critical) > 0 THEN 1 ELSE 0 END FROM checks
