WITH marked AS (
    SELECT *, token <> '' AND lower(token) IN (
        SELECT lower(regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
        FROM file_lines WHERE folder = 'reset_auth'
    ) AS hit
    FROM card_token
)
SELECT
    id, oper_id, token, CASE WHEN hit THEN NULL ELSE m.last_ok_auth END AS last_ok_auth,
    coalesce(hit AND m.last_ok_auth IS NOT NULL, false) AS changed
FROM marked m
