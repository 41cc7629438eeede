WITH possible AS (
    SELECT count(*) FILTER (WHERE code = 'OSKDRO') = 1 AND count(*) FILTER (WHERE code = 'DAXYLT') = 1 FROM operators
), origins AS (
    SELECT oper_id, CASE
        WHEN code = 'DAXYLT' AND (SELECT * FROM possible)
            THEN (SELECT min(oper_id) FROM operators WHERE code = 'OSKDRO')
        ELSE oper_id
    END AS origin
    FROM operators
), cloned AS (
    SELECT c.oper_id, o.type, o.properties, o.brand_params, o.aid_bins
    FROM origins c JOIN operators o ON o.oper_id = c.origin
)
SELECT
    oper_id, type, 'brand_params' AS list_name, e.brand AS entry_key, e.engine AS entry_value,
    e.open_amount, e.max_amount, e.max_days, e.limit1, e.limit2, e.debt_days
FROM (SELECT *, unnest(brand_params) AS e FROM cloned)
UNION ALL
SELECT oper_id, type, 'properties', e.property_key, e.value, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT *, unnest(properties) AS e FROM cloned)
UNION ALL
SELECT oper_id, type, 'aid_bins', e.aid_bin, e.brand, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT *, unnest(aid_bins) AS e FROM cloned)
