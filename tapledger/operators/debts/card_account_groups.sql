WITH RECURSIVE holders(token, par) AS (
    SELECT lower(token), par_reader FROM card_token WHERE token IS NOT NULL
    UNION
    SELECT lower(token), par FROM tap WHERE token IS NOT NULL
), links AS (
    SELECT DISTINCT a.token, b.token AS other FROM holders a JOIN holders b ON a.par = b.par AND a.par <> ''
), reach(token, other) AS (
    SELECT token, token FROM holders
    UNION
    SELECT r.token, l.other FROM reach r JOIN links l ON l.token = r.other
), debts AS (
    SELECT lower(token) AS other, count(*) AS n FROM pay_window
    WHERE lower(stage) IN ('authdeclined', 'debt', 'debtfinal', 'debtmanual') GROUP BY ALL
)
SELECT
    token, min(other) AS group_token, count(*) AS group_size,
    coalesce(sum(n) FILTER (WHERE other = token), 0)::BIGINT AS own_debts, coalesce(sum(n), 0)::BIGINT AS group_debts
FROM reach LEFT JOIN debts USING (other)
GROUP BY token
