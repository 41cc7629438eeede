SELECT oper_id, lower(token) AS token FROM stoplist_inc
WHERE type = 1 AND oper_id IS NOT NULL AND token IS NOT NULL
    AND dttm BETWEEN '2025-01-22 00:00:00' AND '2025-02-28 23:59:59'
EXCEPT
SELECT oper_id, lower(token) FROM stoplist_inc WHERE type = 2 AND dttm > '2025-03-01 00:00:00'
