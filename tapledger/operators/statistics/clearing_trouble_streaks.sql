WITH due AS (
    SELECT *, unnest(generate_series(DATE '2025-01-22', DATE '2025-03-11', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT oper_id, unnest(['clearing', 'payment']) AS kind FROM operators WHERE lower(entity_type) = 'operator')
), days AS (
    SELECT
        due.oper_id, kind, day, count(cld_id) = 0 AS missing,
        bool_or(lower(clearing_stage) IS DISTINCT FROM 'closed') AS troubled
    FROM due
    LEFT JOIN clearing_day d
        ON d.oper_id = due.oper_id AND business_date = day AND contains(lower(cld_id), 'payment') = (kind = 'payment')
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT troubled) OVER (PARTITION BY oper_id, kind ORDER BY day) AS good_days FROM days
)
SELECT
    oper_id, kind, min(day) AS first_date, max(day) AS last_date, count(*) AS n_days,
    count(*) FILTER (WHERE missing) AS n_missing
FROM numbered
WHERE troubled
GROUP BY oper_id, kind, good_days
