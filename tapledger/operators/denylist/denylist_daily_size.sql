WITH calendar AS (
    SELECT oper_id, unnest(generate_series(DATE '2025-01-22', DATE '2025-03-11', INTERVAL 1 DAY))::DATE AS day
    FROM operators
), states AS (
    SELECT
        c.oper_id, c.day,
        coalesce(first(type ORDER BY dttm DESC, type DESC) = 1, false) AS denied,
        coalesce(first(type ORDER BY dttm DESC, type DESC) FILTER (WHERE dttm::DATE < c.day) = 1, false) AS was_denied
    FROM calendar c
    LEFT JOIN stoplist_inc s ON s.oper_id = c.oper_id AND s.dttm::DATE <= c.day AND type IN (1, 2) AND token IS NOT NULL
    GROUP BY c.oper_id, c.day, lower(token)
)
SELECT
    oper_id, day, count(*) FILTER (WHERE denied) AS n_denied,
    count(*) FILTER (WHERE denied AND NOT was_denied) AS n_entered,
    count(*) FILTER (WHERE was_denied AND NOT denied) AS n_left
FROM states
GROUP BY ALL
