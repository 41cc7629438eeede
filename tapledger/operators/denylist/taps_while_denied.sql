SELECT
    t.tapid, t.oper_id, lower(t.token) AS token, t.term_id, t.term_dttm, s.dttm AS added_dttm,
    (epoch_us(t.term_dttm) - epoch_us(s.dttm)) // 1000000 AS seconds_since
FROM tap t
JOIN stoplist_inc s
    ON s.oper_id = t.oper_id AND lower(s.token) = lower(t.token) AND s.dttm <= t.term_dttm AND s.type IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY t.tapid ORDER BY s.dttm DESC, s.type DESC) = 1 AND s.type = 1
