WITH marked AS (
    SELECT *, lower(stage) <> 'open' AND token <> '' AND EXISTS (
        SELECT 1 FROM file_lines l
        WHERE folder = 'close_windows' AND l.oper_id = w.oper_id
            AND lower(regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) = lower(w.token)
    ) AS hit
    FROM pay_window w
)
SELECT
    pwid, oper_id, CASE WHEN hit THEN 'Closed' ELSE m.stage END AS stage,
    coalesce(hit AND lower(m.stage) <> 'closed', false) AS changed
FROM marked m
