SELECT * FROM auth_tx
WHERE resp_code <> 0 AND timestmp BETWEEN '2025-03-11 12:00:00' AND '2025-03-12 12:00:00'
