WITH RECURSIVE uses AS (
    SELECT oper_id, vs, lower(token) AS token, pwid
    FROM pay_window
    WHERE oper_id IS NOT NULL AND token IS NOT NULL AND vs IS NOT NULL
), links AS (
    SELECT DISTINCT a.oper_id, a.vs, a.token, b.token AS other
    FROM uses a JOIN uses b ON a.oper_id = b.oper_id AND a.vs = b.vs AND a.token <> b.token
), reach(oper_id, token, other) AS (
    SELECT oper_id, token, token FROM links
    UNION
    SELECT r.oper_id, r.token, l.other FROM reach r JOIN links l ON l.oper_id = r.oper_id AND l.token = r.other
), members AS (
    SELECT oper_id, token, min(other) AS group_token FROM reach GROUP BY ALL
), sizes AS (
    SELECT
        oper_id, group_token,
        count(DISTINCT token) AS n_tokens, count(DISTINCT vs) AS n_references, count(*) AS n_windows
    FROM uses u JOIN members USING (oper_id, token)
    WHERE EXISTS (SELECT 1 FROM links l WHERE l.oper_id = u.oper_id AND l.vs = u.vs)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (oper_id, group_token)
