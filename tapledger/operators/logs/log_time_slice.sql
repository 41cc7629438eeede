WITH stamped AS (
    SELECT *, CASE
        WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND line NOT LIKE '0000%'
        THEN try_cast(substring(line, 1, 19) AS TIMESTAMP)
    END AS stamp
    FROM file_lines WHERE folder = 'log' AND starts_with(file, 'worker-2025-03-11')
)
SELECT file, line_no, last_value(stamp IGNORE NULLS) OVER (PARTITION BY file ORDER BY line_no) AS log_dttm, line
FROM stamped
QUALIFY log_dttm BETWEEN '2025-03-11 08:00:00' AND '2025-03-11 14:30:00'
