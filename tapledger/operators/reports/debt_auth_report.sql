SELECT
    w.oper_id, w.pwid, a.uuid, w.open_dttm, w.vs, lower(w.token) AS token, w.brand_proc, c.masked_pan,
    a.operation, a.amount, a.resp_code, a.resp_message, a.timestmp AS auth_dttm, c.par_reader
FROM pay_window w
LEFT JOIN card_token c ON c.id = w.token_id
LEFT JOIN auth_tx a ON a.pay_window_id = w.pwid
WHERE w.open_dttm > '2025-01-25 00:00:00' AND lower(w.stage) IN ('authdeclined', 'debt', 'debtfinal', 'debtmanual')
