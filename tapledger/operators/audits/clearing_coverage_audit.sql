SELECT
    w.pwid, w.oper_id, w.open_dttm, w.amount_to_settle, count(d.cld_id) AS n_items, count(DISTINCT d.cld_id) AS n_runs,
    CASE WHEN count(d.cld_id) = 0 THEN 'not_cleared' ELSE 'twice_in_run' END AS finding
FROM pay_window w
LEFT JOIN clearing_item i ON i.paywindow_id = w.pwid
LEFT JOIN clearing_day d ON d.cld_id = i.clearing_day_id
WHERE w.open_dttm < '2025-03-11 00:00:00' AND w.amount_to_settle > 0 AND lower(w.stage) <> 'open'
GROUP BY w.pwid, w.oper_id, w.open_dttm, w.amount_to_settle
HAVING n_items = 0 OR n_items > n_runs
