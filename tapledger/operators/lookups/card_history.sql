WITH history(token, oper_id, kind, event_dttm, ref_id, amount) AS (
    SELECT lower(token), oper_id, 'tap', server_dttm, tapid, NULL::BIGINT FROM tap
    UNION SELECT lower(token), oper_id, 'window', open_dttm, pwid::VARCHAR, amount_to_settle FROM pay_window
    UNION SELECT lower(token), oper_id, 'auth', timestmp, uuid, amount FROM auth_tx
    UNION SELECT lower(token), oper_id, 'denied', dttm, NULL, NULL FROM stoplist_inc WHERE type = 1
    UNION SELECT lower(token), oper_id, 'released', dttm, NULL, NULL FROM stoplist_inc WHERE type = 2
)
SELECT
    token,
    row_number() OVER (
        PARTITION BY token ORDER BY event_dttm NULLS LAST, kind, ref_id NULLS LAST, oper_id NULLS LAST
    ) AS position,
    oper_id, kind, event_dttm, ref_id, amount
FROM history
WHERE token <> '' AND token IN (
    SELECT lower(regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
    FROM file_lines WHERE folder = 'card_lookup'
)
