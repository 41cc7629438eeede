WITH t AS (SELECT * FROM tap WHERE date_trunc('month', server_dttm) = '2025-02-01'),
w AS (SELECT * FROM pay_window WHERE date_trunc('month', open_dttm) = '2025-02-01'),
a AS (SELECT * FROM auth_tx WHERE date_trunc('month', timestmp) = '2025-02-01'),
s AS (SELECT * FROM stoplist_inc WHERE date_trunc('month', dttm) = '2025-02-01')
SELECT
    o.oper_id, o.code,
    (SELECT count(DISTINCT tapid) FROM t WHERE t.oper_id = o.oper_id) AS n_taps,
    (SELECT count(DISTINCT lower(token)) FROM t WHERE t.oper_id = o.oper_id) AS n_cards,
    (SELECT count(*) FROM w WHERE w.oper_id = o.oper_id) AS n_windows,
    (
        SELECT count(*) FROM w
        WHERE w.oper_id = o.oper_id AND lower(stage) IN ('authdeclined', 'debt', 'debtfinal', 'debtmanual')
    ) AS n_debt_windows,
    (SELECT count(*) FROM a WHERE a.oper_id = o.oper_id) AS n_auths,
    (SELECT count(*) FROM a WHERE a.oper_id = o.oper_id AND resp_code <> 0) AS n_failed_auths,
    (SELECT count(DISTINCT lower(token)) FROM s WHERE s.oper_id = o.oper_id AND s.type = 1) AS n_cards_denied
FROM operators o
