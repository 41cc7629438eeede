SELECT oper_id, t.id AS term_id, code, name, max(t.last_call_dttm) AS last_call_dttm
FROM (SELECT *, unnest(terminals) AS t FROM operators)
WHERE t.id <> '' AND t.id IN (
    SELECT regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM file_lines WHERE folder = 'terminal_lookup'
)
GROUP BY ALL
