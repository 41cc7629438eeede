WITH compared AS (
    SELECT
        w.pwid, w.oper_id, w.currency, count(a.uuid) AS n_charges,
        coalesce(sum(a.amount), 0)::BIGINT AS amount_charged, coalesce(w.amount_settled, 0) AS amount_settled
    FROM pay_window w
    LEFT JOIN auth_tx a
        ON a.pay_window_id = w.pwid AND a.resp_code = 0 AND lower(a.operation) IN ('sale', 'debt_recovery')
    GROUP BY ALL
)
SELECT *, CASE
    WHEN n_charges > 1 THEN 'charged_twice' WHEN amount_charged > amount_settled THEN 'not_booked' ELSE 'not_charged'
END AS finding
FROM compared
WHERE n_charges > 1 OR amount_charged <> amount_settled
