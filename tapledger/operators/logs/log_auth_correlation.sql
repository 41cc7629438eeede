WITH stamped AS (
    SELECT *, CASE
        WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND line NOT LIKE '0000%'
        THEN try_cast(substring(line, 1, 19) AS TIMESTAMP)
    END AS stamp
    FROM file_lines WHERE folder = 'log'
), records AS (
    SELECT
        file, min(line_no) AS line_no, min(stamp) AS log_dttm, min(line) FILTER (WHERE stamp IS NOT NULL) AS head,
        string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE stamp IS NULL) AS trace
    FROM (SELECT *, count(stamp) OVER (PARTITION BY file ORDER BY line_no) AS record FROM stamped)
    GROUP BY file, record
), errors AS (
    SELECT file, line_no, log_dttm, split_part(split_part(head, ' auth=', 2), ' ', 1) AS uuid, trace
    FROM records WHERE contains(head, ' ERROR ') AND contains(head, ' auth=')
)
SELECT e.*, a.uuid IS NOT NULL AS found, a.oper_id, a.resp_code, a.timestmp AS auth_dttm
FROM errors e LEFT JOIN auth_tx a ON a.uuid = e.uuid
