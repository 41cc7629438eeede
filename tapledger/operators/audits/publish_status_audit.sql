WITH records(origin, oper_id, token, status, tapid) AS (
    SELECT 'auth', oper_id, lower(token), kafka_send_status, NULL::VARCHAR FROM auth_tx
    UNION ALL SELECT 'window', oper_id, lower(token), kafka_send_status, NULL FROM pay_window
    UNION ALL SELECT 'token', oper_id, lower(token), kafka_send_status, NULL FROM card_token
    UNION ALL SELECT DISTINCT 'tap', oper_id, lower(token), kafka_send_status, tapid FROM tap
), cards AS (
    SELECT
        oper_id, token,
        count(*) FILTER (WHERE origin = 'auth' AND status = 1) > 0 AS auth_ok,
        count(*) FILTER (WHERE origin = 'window' AND status = 1) > 0 AS window_ok,
        count(*) FILTER (WHERE origin = 'token' AND status = 1) > 0 AS token_ok,
        count(*) FILTER (WHERE origin = 'tap' AND status = 1) > 0 AS tap_ok,
        oper_id IN (SELECT oper_id FROM operators WHERE kafka_send_status = 1) AS operator_ok,
        count(*) FILTER (WHERE status IS DISTINCT FROM 1) AS n_unpublished,
        min(tapid) AS first_tapid
    FROM records
    WHERE oper_id IS NOT NULL AND token IS NOT NULL
    GROUP BY oper_id, token
    HAVING bool_or(origin = 'auth')
)
SELECT
    oper_id, token, auth_ok, window_ok, token_ok, tap_ok, operator_ok,
    auth_ok AND window_ok AND token_ok AND tap_ok AND operator_ok AS all_ok,
    n_unpublished,
    CASE WHEN all_ok THEN first_tapid END AS checked_tapid,
    CASE WHEN all_ok THEN first_tapid IN (SELECT tap_id FROM ticket_result WHERE kafka_send_status = 1) END AS ticket_ok
FROM cards
