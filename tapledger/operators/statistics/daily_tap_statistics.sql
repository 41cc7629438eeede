WITH taps AS (
    SELECT DISTINCT *, server_dttm::DATE AS day FROM tap WHERE oper_id IS NOT NULL AND server_dttm IS NOT NULL
), days AS (
    SELECT oper_id, day, count(*) AS n_taps, count(DISTINCT lower(token)) AS n_cards FROM taps GROUP BY ALL
)
SELECT
    *,
    (
        SELECT term_id FROM taps t WHERE t.oper_id = d.oper_id AND t.day = d.day AND term_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS top_term_id,
    (
        SELECT hour(server_dttm)::INT FROM taps t WHERE t.oper_id = d.oper_id AND t.day = d.day
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS peak_hour,
    n_taps - (SELECT count(*) FROM taps t WHERE t.oper_id = d.oper_id AND t.day = d.day - 7) AS week_change
FROM days d
