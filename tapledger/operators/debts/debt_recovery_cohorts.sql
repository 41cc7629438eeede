WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY pay_window_id ORDER BY timestmp, uuid) AS place
    FROM auth_tx
    WHERE lower(operation) IN ('sale', 'debt_recovery') AND lower(resp_type) IS DISTINCT FROM 'temp_fail'
        AND pay_window_id IS NOT NULL AND timestmp IS NOT NULL AND resp_code IS NOT NULL
), recoveries AS (
    SELECT DISTINCT ON (pay_window_id) * FROM attempts WHERE resp_code = 0 ORDER BY place
)
SELECT
    f.oper_id, date_trunc('week', f.timestmp)::DATE AS week, f.resp_code AS first_code,
    count(*) AS n_windows, count(r.uuid) AS n_recovered,
    count(*) FILTER (WHERE r.timestmp <= f.timestmp + INTERVAL 168 HOURS) AS n_within_7_days,
    avg(r.place) AS mean_attempts, avg((epoch_us(r.timestmp) - epoch_us(f.timestmp)) / 3.6e9) AS mean_hours
FROM attempts f
LEFT JOIN recoveries r ON r.pay_window_id = f.pay_window_id
WHERE f.place = 1 AND f.resp_code <> 0
GROUP BY ALL
