SELECT DISTINCT d.cld_id, lower(i.token) AS token, d.oper_id
FROM clearing_day d
JOIN clearing_item i ON i.clearing_day_id = d.cld_id
JOIN pay_window w ON w.oper_id = d.oper_id AND lower(w.token) = lower(i.token)
WHERE lower(w.stage) = 'closed' AND w.amount_settled = 0
    AND w.open_dttm BETWEEN '2025-02-01 00:00:00' AND '2025-03-02 23:59:59'
