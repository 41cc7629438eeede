SELECT
    r.uuid, r.timestmp::DATE AS report_date, r.oper_id, r.pay_window_id, r.resp_code, r.amount,
    c.uuid AS charge_uuid, c.timestmp AS charge_dttm, c.amount AS charge_amount
FROM auth_tx r
LEFT JOIN auth_tx c
    ON c.pay_window_id = r.pay_window_id AND c.timestmp <= r.timestmp
    AND c.resp_code = 0 AND lower(c.operation) IN ('sale', 'debt_recovery')
WHERE lower(r.operation) = 'refund' AND r.timestmp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.uuid ORDER BY c.timestmp DESC, c.uuid) = 1
