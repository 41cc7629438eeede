SELECT DISTINCT ON (oper_id, term_id)
    oper_id, term_id, server_dttm AS last_seen_dttm, tapid AS last_tapid, server_dttm < '2025-03-11 14:30:00' AS silent
FROM tap
WHERE oper_id IS NOT NULL AND term_id IS NOT NULL AND server_dttm IS NOT NULL
ORDER BY server_dttm DESC, tapid
