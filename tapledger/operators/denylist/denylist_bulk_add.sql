SELECT DISTINCT
    oper_id, lower(regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS token,
    code AS oper_code, TIMESTAMP '2025-03-12 14:30:00' AS dttm, 1 AS type
FROM file_lines JOIN operators USING (oper_id)
WHERE folder = 'deny_add' AND token <> ''
