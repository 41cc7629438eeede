SELECT
    oper_id, lower(token) AS token, first(type ORDER BY dttm DESC, type DESC) = 1 AS denied,
    max(dttm) AS last_change_dttm
FROM stoplist_inc
WHERE type IN (1, 2) AND oper_id IS NOT NULL AND token IS NOT NULL AND dttm IS NOT NULL
GROUP BY 1, 2
