SELECT
    CASE
        WHEN o.oper_id IS NULL THEN 'no_operator' WHEN token IS NULL OR token = '' THEN 'no_token'
        WHEN server_dttm IS NULL THEN 'no_time' ELSE 'stored'
    END AS outcome,
    t.oper_id, server_dttm::DATE AS day, count(DISTINCT tapid) AS n_taps
FROM tap t LEFT JOIN operators o ON o.oper_id = t.oper_id
GROUP BY ALL
