WITH runs AS (
    SELECT *, contains(lower(cld_id), 'payment') AS is_payment
    FROM clearing_day WHERE oper_id IS NOT NULL AND business_date IS NOT NULL
), days AS (
    SELECT
        oper_id, business_date,
        first(lower(clearing_stage) ORDER BY cld_id) FILTER (WHERE NOT is_payment) AS clearing_stage,
        first(lower(clearing_stage) ORDER BY cld_id) FILTER (WHERE is_payment) AS payment_stage
    FROM runs GROUP BY oper_id, business_date
), cleared AS (
    SELECT DISTINCT
        r.oper_id, r.business_date, w.pwid, w.currency,
        coalesce(w.amount_to_settle, 0) AS due, coalesce(w.amount_settled, 0) AS paid
    FROM runs r
    JOIN clearing_item i ON i.clearing_day_id = r.cld_id
    JOIN pay_window w ON w.pwid = i.paywindow_id
    WHERE NOT r.is_payment
)
SELECT
    oper_id, business_date, currency, clearing_stage, payment_stage,
    count(pwid) AS n_windows, count(*) FILTER (WHERE paid < due) AS n_unpaid,
    coalesce(sum(due), 0)::BIGINT AS amount_to_settle, coalesce(sum(paid), 0)::BIGINT AS amount_settled
FROM days LEFT JOIN cleared USING (oper_id, business_date)
GROUP BY ALL
