SELECT
    t.oper_id, t.server_dttm::DATE AS day,
    count(DISTINCT t.tapid) AS n_taps,
    count(DISTINCT r.tap_id) AS n_ticketed,
    count(DISTINCT t.tapid) FILTER (WHERE i.cldi_id IS NOT NULL) AS n_in_item,
    count(DISTINCT t.tapid) FILTER (WHERE d.cld_id IS NOT NULL) AS n_in_run,
    count(DISTINCT t.tapid) FILTER (
        WHERE lower(i.clearing_stage) = 'closed' AND lower(d.clearing_stage) = 'closed'
    ) AS n_closed
FROM tap t
LEFT JOIN ticket_result r ON r.tap_id = t.tapid
LEFT JOIN clearing_item i ON i.cldi_id = r.clearing_id
LEFT JOIN clearing_day d ON d.cld_id = i.clearing_day_id
GROUP BY ALL
