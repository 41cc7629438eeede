SELECT count(*) AS n_items, count(DISTINCT business_date) AS n_days
FROM clearing_item
WHERE business_date >= '2025-02-01'
