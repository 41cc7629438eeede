WITH targets AS (
    SELECT *, unnest(['clearing', 'payment']) AS kind FROM monitor_config
    WHERE operid IS NOT NULL AND clearing_enabled = 'True' AND from_hour < 12 AND to_hour > 12
), staged AS (
    SELECT t.*, d.cld_id, lower(d.clearing_stage) AS stage
    FROM targets t
    LEFT JOIN clearing_day d
        ON d.oper_id = t.operid AND d.business_date = '2025-03-11' AND (d.sequence IS NULL) = (t.kind = 'payment')
    QUALIFY row_number() OVER (PARTITION BY t.section, t.kind ORDER BY d.cld_id) = 1
)
SELECT
    section, kind, operid AS oper_id, DATE '2025-03-11' AS business_date, cld_id, stage,
    CASE
        WHEN stage IS NULL THEN 'missing'
        WHEN stage IN ('closed', 'inprocess') THEN 'ok'
        WHEN stage = 'tosend' THEN 'to_send'
        ELSE 'invalid_stage'
    END AS finding,
    CASE
        WHEN stage IN ('closed', 'inprocess') THEN 0
        WHEN stage = 'tosend' AND (kind = 'payment' OR escalate_clearing_tosend IS NOT true) THEN 1
        ELSE 2
    END AS severity
FROM staged
