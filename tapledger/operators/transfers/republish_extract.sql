-- Leaves out the JSON value, whose layout is free.
WITH records(topic, message_key, oper_id, dttm) AS (
    SELECT DISTINCT 'taps', tapid, oper_id, server_dttm FROM tap
    UNION ALL SELECT 'paywindows', pwid::VARCHAR, oper_id, open_dttm FROM pay_window
    UNION ALL SELECT 'authtxs', uuid, oper_id, timestmp FROM auth_tx
    UNION ALL SELECT 'clearing-days', cld_id, oper_id, business_date FROM clearing_day
    UNION ALL SELECT 'clearing-items', cldi_id, oper_id, i.business_date
        FROM clearing_item i JOIN clearing_day ON cld_id = clearing_day_id
), selected AS (
    SELECT topic, message_key, oper_id FROM records WHERE dttm BETWEEN '2025-02-01 00:00:00' AND '2025-02-28 18:00:00'
    UNION ALL SELECT 'operators', oper_id::VARCHAR, oper_id FROM operators
    UNION ALL SELECT 'tokens', id::VARCHAR, oper_id FROM card_token
    UNION ALL SELECT 'terminals', t.id, oper_id FROM (SELECT oper_id, unnest(terminals) AS t FROM operators)
)
SELECT * FROM selected WHERE oper_id IN (SELECT oper_id FROM operators WHERE code IN ('VELDRO', 'OSKDRO', 'QARDRO'))
