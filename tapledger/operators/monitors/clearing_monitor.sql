WITH active AS (
    SELECT * FROM monitor_config WHERE clearing_enabled = 'True' AND from_hour < 12 AND to_hour > 12
), targets AS (
    SELECT operid AS oper_id, section AS code, true AS direct, escalate_payment_tosend
    FROM active WHERE operid IS NOT NULL
    UNION ALL
    SELECT oper_id, code, false, false FROM active JOIN operators ON type = opertype WHERE operid IS NULL
), runs AS (
    SELECT
        oper_id, cld_id, lower(clearing_stage) AS stage,
        CASE WHEN contains(lower(cld_id), 'payment') THEN 'payment' ELSE 'clearing' END AS kind
    FROM clearing_day WHERE business_date = '2025-03-11'
), staged AS (
    SELECT t.*, (
        SELECT stage FROM runs r WHERE r.oper_id = t.oper_id AND r.kind = t.kind ORDER BY cld_id LIMIT 1
    ) AS stage
    FROM (SELECT *, unnest(['clearing', 'payment']) AS kind FROM targets) t
), members(finding, code) AS (
    SELECT kind || '_missing', code FROM staged WHERE stage IS NULL
    UNION SELECT kind || '_to_send', code FROM staged WHERE stage = 'tosend'
    UNION SELECT 'payment_failed', code FROM staged
        WHERE direct AND kind = 'payment' AND (stage = 'failed' OR stage = 'tosend' AND escalate_payment_tosend)
    UNION SELECT kind || '_running', code FROM runs JOIN operators USING (oper_id) WHERE stage = 'inprocess'
    UNION SELECT unnest([
        'clearing_missing', 'payment_missing', 'payment_failed',
        'clearing_to_send', 'payment_to_send', 'clearing_running', 'payment_running'
    ]), NULL
)
SELECT
    finding, coalesce(string_agg(code, ',' ORDER BY code), '') AS codes, count(code) AS n_codes,
    CASE WHEN EXISTS (
        SELECT 1 FROM members m WHERE m.code IS NOT NULL AND (m.finding LIKE '%missing' OR m.finding LIKE '%failed')
    ) THEN 2 ELSE 0 END AS status
FROM members
GROUP BY finding
