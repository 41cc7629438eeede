WITH active AS (
    SELECT * FROM monitor_config WHERE clearing_enabled = 'True' AND from_hour < 12 AND to_hour > 12
), targets AS (
    SELECT section, operid AS oper_id, section AS code, true AS direct, escalate_payment_tosend
    FROM active WHERE operid IS NOT NULL
    UNION ALL
    SELECT section, oper_id, code, false, escalate_payment_tosend
    FROM active JOIN operators ON type = opertype WHERE operid IS NULL
), staged AS (
    SELECT t.*, (
        SELECT lower(clearing_stage) FROM clearing_day d
        WHERE d.oper_id = t.oper_id AND business_date = '2025-03-11'
            AND contains(lower(cld_id), 'payment') = (t.kind = 'payment')
        ORDER BY cld_id LIMIT 1
    ) AS stage
    FROM (SELECT *, unnest(['clearing', 'payment']) AS kind FROM targets) t
)
SELECT
    section, oper_id, kind, code, direct, stage,
    CASE
        WHEN stage IS NULL THEN 'missing'
        WHEN direct AND kind = 'payment' AND (stage = 'failed' OR stage = 'tosend' AND escalate_payment_tosend)
            THEN 'failed'
        WHEN stage = 'tosend' THEN 'to_send'
        WHEN kind = 'clearing' AND stage = 'open' OR kind = 'payment' AND stage = 'inprocess' THEN 'ok'
        ELSE 'unreported'
    END AS finding,
    CASE finding WHEN 'missing' THEN 2 WHEN 'failed' THEN 2 WHEN 'to_send' THEN 1 ELSE 0 END AS severity
FROM staged
