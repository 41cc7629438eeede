WITH debts AS (
    SELECT oper_id, lower(token) AS token, count(*) AS n FROM pay_window
    WHERE lower(stage) IN ('authdeclined', 'debt', 'debtfinal', 'debtmanual') AND amount_to_settle > 0
    GROUP BY 1, 2
), states AS (
    SELECT
        oper_id, lower(token) AS token,
        first(type ORDER BY dttm DESC, type DESC) AS last_type, max(dttm) AS last_dttm
    FROM stoplist_inc WHERE type IN (1, 2) AND dttm IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    oper_id, token, CASE WHEN n > 0 THEN 'add' ELSE 'remove' END AS action,
    coalesce(n, 0) AS n_debts, last_dttm AS last_change_dttm
FROM debts FULL JOIN states USING (oper_id, token)
WHERE oper_id IS NOT NULL AND token IS NOT NULL
    AND (n > 0 AND last_type IS DISTINCT FROM 1 OR n IS NULL AND last_type = 1)
