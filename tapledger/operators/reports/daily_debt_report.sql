WITH report AS (
    SELECT
        w.oper_id, w.pwid, c.id AS card_id, w.open_dttm, lower(w.token) AS token, w.brand_proc AS card_brand,
        (w.amount_to_settle + 50) // 100 AS amount, w.currency, s.stage,
        (SELECT max(t.term_dttm)::DATE FROM tap t WHERE t.tapid = w.open_tap) AS service_date,
        w.vs AS prn, c.masked_pan, c.par_reader AS par,
        CASE WHEN EXISTS (
            SELECT 1 FROM pay_window p
            WHERE p.oper_id = w.oper_id AND lower(p.token) = lower(w.token)
                AND lower(p.stage) = 'closed' AND p.amount_settled > 0
        ) THEN 'YES' ELSE 'NO' END AS cleared_before,
        CASE WHEN w.open_tap = w.last_tap THEN 'ONLY ONE TAP FOR PWID' ELSE 'MULTIPLE TAPS FOR PWID' END AS tap_pwid
    FROM pay_window w
    JOIN (VALUES ('AuthDeclined'), ('Debt'), ('DebtFinal'), ('DebtSettled'), ('NoAuthDone')) s(stage)
        ON lower(s.stage) = lower(w.stage)
    LEFT JOIN card_token c ON lower(c.token) = lower(w.token)
    WHERE w.open_dttm > '2025-01-25 00:00:00' AND w.amount_to_settle > 0
)
SELECT
    *,
    CASE WHEN row_number() OVER (PARTITION BY oper_id ORDER BY open_dttm DESC, pwid, card_id) = 1
        THEN (sum(amount) OVER (PARTITION BY oper_id))::BIGINT END AS total_debt
FROM report
