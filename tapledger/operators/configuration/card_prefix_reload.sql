WITH parsed AS (
    SELECT delivery_date, regexp_extract(
        line, '^[ \t\r]*([0-9]{3,12}),([0-9]{3,12}),([A-Za-z]+)[ \t\r]*$', ['low', 'high', 'brand']
    ) AS part
    FROM range_lines
), valid AS (
    SELECT
        delivery_date, rpad(part.low, 12, '0')::BIGINT AS low, rpad(part.high, 12, '9')::BIGINT AS high,
        upper(part.brand) AS brand
    FROM parsed
    WHERE part.brand <> '' AND low <= high AND delivery_date IN (DATE '2025-03-11', DATE '2025-03-12')
), branded AS (
    SELECT
        point,
        arg_min(brand, (high - low, brand)) FILTER (delivery_date = DATE '2025-03-11') AS old_brand,
        arg_min(brand, (high - low, brand)) FILTER (delivery_date = (SELECT max(delivery_date) FROM valid)) AS new_brand
    FROM (SELECT DISTINCT unnest([low, high + 1]) AS point FROM valid)
    LEFT JOIN valid ON point BETWEEN low AND high
    GROUP BY point
), turns AS (
    FROM branded QUALIFY [old_brand, new_brand] IS DISTINCT FROM lag([old_brand, new_brand]) OVER (ORDER BY point)
)
SELECT
    lpad(point::VARCHAR, 12, '0') AS range_low,
    lpad((lead(point) OVER (ORDER BY point) - 1)::VARCHAR, 12, '0') AS range_high,
    old_brand, new_brand,
    CASE
        WHEN old_brand IS NULL THEN 'added'
        WHEN new_brand IS NULL THEN 'removed'
        WHEN old_brand = new_brand THEN 'unchanged'
        ELSE 'changed'
    END AS change
FROM turns
QUALIFY coalesce(old_brand, new_brand) IS NOT NULL
