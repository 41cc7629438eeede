WITH entries(oper_id, setting, value) AS (
    SELECT oper_id, 'property:' || e.property_key, e.value FROM (SELECT oper_id, unnest(properties) AS e FROM operators)
    UNION ALL
    SELECT oper_id, 'aid_bin:' || e.aid_bin, e.brand FROM (SELECT oper_id, unnest(aid_bins) AS e FROM operators)
    UNION ALL
    SELECT
        oper_id,
        'brand:' || e.brand || ':'
            || unnest(['engine', 'open_amount', 'max_amount', 'max_days', 'limit1', 'limit2', 'debt_days']),
        unnest([e.engine] || [e.open_amount, e.max_amount, e.max_days, e.limit1, e.limit2, e.debt_days]::VARCHAR[])
    FROM (SELECT oper_id, unnest(brand_params) AS e FROM operators)
), settings AS (
    SELECT oper_id, setting, max(value) AS value FROM entries WHERE setting IS NOT NULL GROUP BY oper_id, setting
), usual AS (
    SELECT o.type, setting, value AS usual_value, count(*) AS n_agreeing
    FROM settings JOIN operators o USING (oper_id)
    WHERE value IS NOT NULL
    GROUP BY o.type, setting, value
)
SELECT o.oper_id, u.setting, o.type, s.value, u.usual_value, u.n_agreeing
FROM operators o
JOIN usual u ON u.type = o.type
LEFT JOIN settings s ON s.oper_id = o.oper_id AND s.setting = u.setting
WHERE s.value IS DISTINCT FROM u.usual_value
    AND 2 * u.n_agreeing > (SELECT count(*) FROM operators p WHERE p.type = o.type)
