WITH lines AS (
    SELECT
        file, line_no, folder, oper_id,
        nullif(lower(regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')), '') AS token
    FROM file_lines WHERE folder IN ('deny_add', 'deny_remove', 'close_windows', 'reset_auth')
)
SELECT *, CASE
    WHEN token IS NULL THEN 'blank'
    WHEN NOT regexp_full_match(token, '[0-9a-f]{66}') THEN 'malformed'
    WHEN EXISTS (SELECT 1 FROM lines e WHERE e.file = l.file AND e.token = l.token AND e.line_no < l.line_no)
        THEN 'repeated'
    WHEN NOT EXISTS (SELECT 1 FROM card_token c WHERE lower(c.token) = l.token) THEN 'unknown'
    WHEN oper_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM card_token c WHERE lower(c.token) = l.token AND c.oper_id = l.oper_id)
        THEN 'other_operator'
    ELSE 'ok'
END AS verdict
FROM lines l
