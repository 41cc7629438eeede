WITH failures AS (
    SELECT oper_id, resp_code, code, substring(resp_message, 1, 100) AS message, resp_core AS core
    FROM auth_tx JOIN operators USING (oper_id)
    WHERE lower(resp_type) = 'temp_fail' AND lower(entity_type) = 'operator'
        AND timestmp BETWEEN '2025-03-12 10:00:00' AND '2025-03-12 12:00:00'
)
SELECT
    oper_id, resp_code, code, count(*) AS n_failures,
    string_agg(DISTINCT message, ',' ORDER BY message) AS messages,
    string_agg(DISTINCT core, ',' ORDER BY core) AS cores,
    count(*) > 10 AS flagged
FROM failures
GROUP BY oper_id, resp_code, code
