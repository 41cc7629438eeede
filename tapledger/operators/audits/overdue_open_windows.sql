WITH aged AS (
    SELECT
        pwid, oper_id, lower(token) AS token, brand_proc, amount_to_settle, open_dttm,
        (DATE '2025-03-12' - open_dttm::DATE)::INT AS age_days,
        coalesce((
            SELECT min(o.entry.max_days) FROM (SELECT oper_id, unnest(brand_params) AS entry FROM operators) o
            WHERE o.oper_id = w.oper_id AND o.entry.brand = w.brand_proc
        ), 7) AS max_days
    FROM pay_window w WHERE lower(stage) = 'open'
)
SELECT * FROM aged WHERE age_days > max_days
