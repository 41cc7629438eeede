WITH stamped AS (
    SELECT try_cast(substring(line, 1, 19) AS TIMESTAMP) AS stamp, split_part(line, ' ', 3) AS level
    FROM file_lines
    WHERE folder = 'log' AND line NOT LIKE '0000%'
        AND regexp_matches(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT
    time_bucket(INTERVAL 5 MINUTES, stamp) AS span_start, count(*) AS n_lines,
    count(*) FILTER (WHERE level = 'WARN') AS n_warnings, count(*) FILTER (WHERE level = 'ERROR') AS n_errors,
    min(stamp) FILTER (WHERE level = 'ERROR') AS first_error_dttm
FROM stamped
WHERE stamp IS NOT NULL
GROUP BY ALL
