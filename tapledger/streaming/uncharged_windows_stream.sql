SELECT
    w.pwid, w.oper_id, w.open_dttm, w.amount_to_settle, count(a.uuid) AS n_attempts,
    CASE WHEN count(a.uuid) = 0 THEN 'not_tried' ELSE 'not_approved' END AS finding
FROM pay_window w
LEFT JOIN auth_tx a
    ON a.pay_window_id = w.pwid AND lower(a.operation) IN ('sale', 'debt_recovery')
    AND a.timestmp BETWEEN w.open_dttm AND w.open_dttm + INTERVAL 48 HOURS
WHERE w.amount_to_settle > 0 AND w.open_dttm <= '2025-03-10 12:00:00'
GROUP BY w.pwid, w.oper_id, w.open_dttm, w.amount_to_settle
HAVING count(*) FILTER (WHERE a.resp_code = 0) = 0
