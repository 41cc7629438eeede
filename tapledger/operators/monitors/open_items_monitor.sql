SELECT
    d.cld_id, o.oper_id, o.code, d.business_date, count(i.cldi_id) AS n_open,
    CASE WHEN count(i.cldi_id) >= 1 THEN 2 ELSE 0 END AS severity
FROM clearing_day d
JOIN operators o ON o.oper_id = d.oper_id AND lower(o.entity_type) = 'operator'
LEFT JOIN clearing_item i ON i.clearing_day_id = d.cld_id AND lower(i.clearing_stage) = 'open'
WHERE d.business_date = '2025-03-11' AND lower(d.clearing_stage) = 'closed' AND NOT contains(lower(d.cld_id), 'payment')
GROUP BY d.cld_id, o.oper_id, o.code, d.business_date
