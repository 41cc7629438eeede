WITH changes AS (
    SELECT oper_id, lower(token) AS token, dttm, max(type) AS type
    FROM stoplist_inc
    WHERE type IN (1, 2) AND oper_id IS NOT NULL AND token IS NOT NULL AND dttm IS NOT NULL
    GROUP BY 1, 2, 3
), switches AS (
    SELECT * FROM changes QUALIFY type <> lag(type, 1, 2) OVER (PARTITION BY oper_id, token ORDER BY dttm)
)
SELECT oper_id, token, dttm AS denied_from, lead(dttm) OVER (PARTITION BY oper_id, token ORDER BY dttm) AS denied_until
FROM switches
QUALIFY type = 1
