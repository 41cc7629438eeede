WITH declines AS (
    SELECT
        a.oper_id, a.timestmp,
        first(s.type ORDER BY s.dttm DESC, s.type DESC) FILTER (WHERE s.dttm < a.timestmp) AS last_type,
        min(s.dttm) FILTER (WHERE s.type = 1 AND s.dttm >= a.timestmp) AS added
    FROM auth_tx a
    LEFT JOIN stoplist_inc s ON s.oper_id = a.oper_id AND lower(s.token) = lower(a.token) AND s.type IN (1, 2)
    WHERE lower(a.operation) = 'sale' AND a.resp_code <> 0 AND lower(a.resp_type) IS DISTINCT FROM 'temp_fail'
        AND a.oper_id IS NOT NULL AND a.token IS NOT NULL AND a.timestmp IS NOT NULL
    GROUP BY a.uuid, a.oper_id, a.timestmp
)
SELECT
    oper_id, count(*) AS n_declines,
    count(*) FILTER (WHERE added <= timestmp + INTERVAL 1 HOUR) AS n_within_hour,
    count(*) FILTER (WHERE added <= timestmp + INTERVAL 24 HOURS) AS n_within_day,
    count(*) FILTER (WHERE added IS NULL) AS n_never
FROM declines
WHERE last_type IS DISTINCT FROM 1
GROUP BY oper_id
