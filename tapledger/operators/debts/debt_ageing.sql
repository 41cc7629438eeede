WITH debts AS (
    SELECT
        *, coalesce(amount_to_settle, 0) - coalesce(amount_settled, 0) AS owed,
        DATE '2025-03-12' - open_dttm::DATE AS age
    FROM pay_window WHERE lower(stage) IN ('authdeclined', 'debt', 'debtfinal', 'debtmanual')
), bands AS (
    SELECT
        oper_id, currency,
        CASE
            WHEN age IS NULL THEN 'unknown' WHEN age >= 31 THEN '31+' WHEN age >= 15 THEN '15-30'
            WHEN age >= 8 THEN '8-14' ELSE '0-7'
        END AS age_band,
        count(*) AS n_windows, count(DISTINCT lower(token)) AS n_cards, sum(owed)::BIGINT AS amount_owed
    FROM debts WHERE owed > 0 GROUP BY ALL
)
SELECT *, amount_owed / sum(amount_owed) OVER (PARTITION BY oper_id, currency) AS share FROM bands
