SELECT * REPLACE (lower(token) AS token), row_number() OVER (ORDER BY server_dttm DESC, tapid) AS position
FROM (SELECT DISTINCT * FROM tap)
WHERE term_id = 'OSKDRO-0001' AND server_dttm BETWEEN TIMESTAMP '2025-02-01' AND TIMESTAMP '2025-03-10'
ORDER BY position
