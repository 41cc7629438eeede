WITH records(table_name, record_key, oper_id, dttm, status) AS (
    SELECT 'tap', tapid, oper_id, server_dttm, kafka_send_status FROM tap
    UNION SELECT 'pay_window', pwid::VARCHAR, oper_id, open_dttm, kafka_send_status FROM pay_window
    UNION SELECT 'auth_tx', uuid, oper_id, timestmp, kafka_send_status FROM auth_tx
)
SELECT
    table_name, oper_id, dttm::DATE AS day, count(*) AS n_unpublished, min(dttm) AS first_dttm, max(dttm) AS last_dttm
FROM records
WHERE status IS DISTINCT FROM 1
GROUP BY ALL
