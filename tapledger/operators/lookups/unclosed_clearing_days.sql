SELECT * FROM clearing_day
WHERE business_date BETWEEN '2025-02-26' AND '2025-03-11' AND lower(clearing_stage) <> 'closed'
