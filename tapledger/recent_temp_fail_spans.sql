WITH failures AS (
    SELECT
        oper_id, resp_code, substring(resp_message, 1, 100) AS message, resp_core AS core,
        time_bucket(INTERVAL 15 MINUTES, timestmp) - to_minutes(unnest(range(0, 45, 15))) AS span_start
    FROM auth_tx JOIN operators USING (oper_id)
    WHERE lower(resp_type) = 'temp_fail' AND lower(entity_type) = 'operator' AND timestmp IS NOT NULL
)
SELECT
    oper_id, resp_code, span_start, span_start + INTERVAL 45 MINUTES AS span_end, count(*) AS n_failures,
    count(*) > 4 AS flagged,
    string_agg(DISTINCT message, ',' ORDER BY message) AS messages,
    string_agg(DISTINCT core, ',' ORDER BY core) AS cores
FROM failures
WHERE span_start + INTERVAL 45 MINUTES > TIMESTAMP '2025-03-12'
GROUP BY oper_id, resp_code, span_start
