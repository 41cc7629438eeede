WITH distinct_rows(table_name, day, token, copies) AS (
    SELECT 'tap', server_dttm::DATE, token, n FROM (SELECT *, count(*) AS n FROM tap GROUP BY ALL)
    UNION ALL SELECT 'pay_window', open_dttm::DATE, token, n FROM (SELECT *, count(*) AS n FROM pay_window GROUP BY ALL)
    UNION ALL SELECT 'auth_tx', timestmp::DATE, token, n FROM (SELECT *, count(*) AS n FROM auth_tx GROUP BY ALL)
    UNION ALL SELECT 'clearing_item', business_date, token, n
        FROM (SELECT *, count(*) AS n FROM clearing_item GROUP BY ALL)
    UNION ALL SELECT 'stoplist_inc', dttm::DATE, token, n FROM (SELECT *, count(*) AS n FROM stoplist_inc GROUP BY ALL)
)
SELECT table_name, day, sum(copies)::BIGINT AS n_read, count(*) AS n_stored, count(DISTINCT lower(token)) AS n_tokens
FROM distinct_rows
GROUP BY ALL
