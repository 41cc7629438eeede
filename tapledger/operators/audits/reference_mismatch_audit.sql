SELECT
    a.uuid, w.pwid AS wrong_pwid, a.pay_window_id, a.vs, a.amount,
    coalesce(a.oper_id = w.oper_id, false) AS same_operator,
    coalesce(lower(a.token) = lower(w.token), false) AS same_card
FROM auth_tx a
JOIN pay_window w ON w.vs = a.vs AND w.pwid <> a.pay_window_id
