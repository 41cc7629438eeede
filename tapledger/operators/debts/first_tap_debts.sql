WITH firsts AS (
    SELECT DISTINCT ON (oper_id, lower(token)) *
    FROM tap
    WHERE server_dttm BETWEEN '2025-02-01 00:00:00' AND '2025-03-11 23:59:59'
    ORDER BY server_dttm, tapid
)
SELECT
    w.pwid, a.uuid, t.oper_id, t.server_dttm AS first_tap_dttm, lower(t.token) AS token, t.par, t.masked_pan,
    t.term_id, w.amount_to_settle, a.resp_code, a.resp_message
FROM firsts t
JOIN pay_window w
    ON w.oper_id = t.oper_id AND lower(w.token) = lower(t.token) AND w.open_tap = t.tapid
    AND w.open_dttm BETWEEN '2025-02-01 00:00:00' AND '2025-03-11 23:59:59'
    AND lower(w.stage) IN ('authdeclined', 'debt', 'debtfinal', 'debtsettled', 'noauthdone')
JOIN auth_tx a
    ON a.oper_id = t.oper_id AND a.vs = w.vs
    AND a.timestmp BETWEEN '2025-02-01 00:00:00' AND '2025-03-11 23:59:59'
    AND lower(a.operation) NOT IN ('preauth', 'card_verify')
