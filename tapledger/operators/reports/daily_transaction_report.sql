SELECT
    a.timestmp::DATE AS report_date, a.uuid, c.id AS card_id, w.pwid, o.code AS oper_code, a.term_id,
    c.masked_pan, a.operation, a.resp_code, a.resp_message, w.vs, a.timestmp AS auth_dttm, a.brand, a.rrn,
    a.amount, w.open_dttm::DATE AS business_day
FROM auth_tx a
LEFT JOIN card_token c ON lower(c.token) = lower(a.token)
LEFT JOIN pay_window w ON w.vs = a.vs
LEFT JOIN operators o ON o.oper_id = a.oper_id
WHERE a.timestmp::DATE BETWEEN '2025-02-01' AND '2025-03-11'
