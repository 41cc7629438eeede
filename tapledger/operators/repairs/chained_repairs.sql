WITH steps AS (
    SELECT unnest(range(6))::INTEGER AS step
), listed AS (
    SELECT nullif(lower(regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')), '') AS card
    FROM file_lines WHERE folder = 'reset_auth'
), cards AS (
    SELECT step, oper_id, count(*) AS n_cleared
    FROM steps CROSS JOIN card_token
    WHERE last_ok_auth IS NULL OR (step >= 1 AND lower(token) IN (FROM listed))
    GROUP BY ALL
), backfilled AS (
    SELECT card, min(step) AS since
    FROM (
        SELECT lower(token) AS card, CASE WHEN d.business_date = DATE '2025-02-26' THEN 2 ELSE 3 END AS step
        FROM clearing_item JOIN clearing_day d ON cld_id = clearing_day_id
        WHERE vs IS NULL AND d.business_date BETWEEN DATE '2025-02-26' AND DATE '2025-02-28'
        GROUP BY ALL
        HAVING count(*) > 1
    )
    GROUP BY card
), items AS (
    SELECT
        step, oper_id,
        count(*) FILTER (vs IS NULL AND (since IS NULL OR since > step)) AS n_missing_vs,
        count(DISTINCT vs) + count(DISTINCT card) FILTER (vs IS NULL AND since <= step) AS n_references
    FROM steps CROSS JOIN clearing_item
    JOIN clearing_day ON cld_id = clearing_day_id
    LEFT JOIN backfilled ON card = lower(token)
    GROUP BY step, oper_id
), given AS (
    SELECT
        oper_id, code, count(*) OVER (PARTITION BY code) = 1 AS is_clear,
        coalesce(len(properties), 0) + coalesce(len(brand_params), 0) + coalesce(len(aid_bins), 0) AS n,
        {'type': type, 'n': n} AS own
    FROM operators
), cloned_once AS (
    SELECT t.*, coalesce(o.own, t.own) AS once
    FROM given t LEFT JOIN given o ON t.code = 'DAXYLT' AND o.code = 'OSKDRO' AND t.is_clear AND o.is_clear
), configured AS (
    SELECT step, t.oper_id, CASE step WHEN 5 THEN coalesce(o.once, t.once) WHEN 4 THEN t.once ELSE t.own END AS setup
    FROM steps CROSS JOIN cloned_once t
    LEFT JOIN cloned_once o ON t.code = 'BREYLT' AND o.code = 'DAXYLT' AND t.is_clear AND o.is_clear
)
SELECT
    step, oper_id, setup.type AS type, setup.n AS n_entries, coalesce(n_cleared, 0) AS n_cleared,
    coalesce(n_missing_vs, 0) AS n_missing_vs, coalesce(n_references, 0) AS n_references
FROM configured LEFT JOIN cards USING (step, oper_id) LEFT JOIN items USING (step, oper_id)
