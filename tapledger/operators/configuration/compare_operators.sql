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
), chosen AS (
    SELECT code, min(oper_id) AS oper_id FROM operators WHERE code IN ('VELDRO', 'OSKDRO') GROUP BY code
)
SELECT
    setting, max(value) FILTER (WHERE code = 'VELDRO') AS value_a, max(value) FILTER (WHERE code = 'OSKDRO') AS value_b,
    value_a IS DISTINCT FROM value_b AS differs
FROM entries JOIN chosen USING (oper_id)
WHERE setting IS NOT NULL
GROUP BY setting
