WITH used AS (
    SELECT
        oper_id, term_id, count(DISTINCT tapid) AS n_taps, count(DISTINCT server_dttm::DATE) AS n_days,
        count(DISTINCT lower(token)) AS n_cards, max(server_dttm) AS last_tap_dttm
    FROM tap
    WHERE oper_id IS NOT NULL AND date_trunc('month', server_dttm) = '2025-02-01'
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT oper_id, t.id AS term_id, true AS on_record
    FROM (SELECT oper_id, unnest(terminals) AS t FROM operators)
)
SELECT
    oper_id, term_id,
    CASE WHEN on_record IS NULL THEN 'unlisted' WHEN used.n_taps > 0 THEN 'active' ELSE 'idle' END AS status,
    coalesce(n_taps, 0) AS n_taps, coalesce(n_days, 0) AS n_days, coalesce(n_cards, 0) AS n_cards, last_tap_dttm
FROM used FULL JOIN listed USING (oper_id, term_id)
WHERE term_id IS NOT NULL
