SELECT *, row_number() OVER (ORDER BY cld_id) AS position
FROM clearing_day
WHERE lower(cld_id) LIKE '03__-payment-202502%'
ORDER BY position
