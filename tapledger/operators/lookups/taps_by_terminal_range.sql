SELECT *, row_number() OVER (ORDER BY server_dttm DESC, tapid) AS position
FROM (SELECT DISTINCT * FROM tap)
WHERE term_id = 'OSKDRO-0001' AND server_dttm BETWEEN '2025-02-01 00:00:00' AND '2025-03-10 00:00:00'
ORDER BY position
