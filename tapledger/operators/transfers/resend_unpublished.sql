-- Leaves out the JSON value, whose layout is free.
WITH records(topic, message_key, oper_id, old_status) AS (
    SELECT 'tokens', id::VARCHAR, oper_id, kafka_send_status FROM card_token
    UNION SELECT 'taps', tapid, oper_id, kafka_send_status FROM tap
    UNION SELECT 'paywindows', pwid::VARCHAR, oper_id, kafka_send_status FROM pay_window
    UNION SELECT 'authtxs', uuid, oper_id, kafka_send_status FROM auth_tx
)
SELECT * FROM records WHERE old_status IS DISTINCT FROM 1
