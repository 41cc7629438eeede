WITH limited AS (
    SELECT
        w.pwid, w.oper_id, w.brand_proc, w.amount_to_settle, min(o.entry.max_amount) AS max_amount,
        min(l.server_dttm::DATE - f.server_dttm::DATE)::INT AS span_days, min(o.entry.max_days) AS max_days
    FROM pay_window w
    JOIN (SELECT oper_id, unnest(brand_params) AS entry FROM operators) o
        ON o.oper_id = w.oper_id AND o.entry.brand = w.brand_proc
    LEFT JOIN (SELECT DISTINCT * FROM tap) f ON f.tapid = w.open_tap
    LEFT JOIN (SELECT DISTINCT * FROM tap) l ON l.tapid = w.last_tap
    GROUP BY ALL
)
SELECT
    *,
    coalesce(amount_to_settle > max_amount, false) AS over_amount,
    coalesce(span_days > max_days, false) AS over_days
FROM limited
WHERE amount_to_settle > max_amount OR span_days > max_days
