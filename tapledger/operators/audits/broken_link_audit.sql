WITH taps AS (SELECT DISTINCT * FROM tap),
tickets AS (SELECT DISTINCT * FROM ticket_result),
links AS (
    SELECT unnest(range(1, 10)) AS number, unnest([
        'tap.oper_id', 'pay_window.token_id', 'pay_window.open_tap', 'pay_window.last_tap', 'ticket_result.tap_id',
        'auth_tx.pay_window_id', 'clearing_item.paywindow_id', 'ticket_result.clearing_id',
        'clearing_item.clearing_day_id'
    ]) AS link
), pointers(number, target, found) AS (
    SELECT 1, oper_id::VARCHAR, oper_id IN (SELECT oper_id FROM operators) FROM taps
    UNION ALL SELECT 2, token_id::VARCHAR, token_id IN (SELECT id FROM card_token) FROM pay_window
    UNION ALL SELECT 3, open_tap, open_tap IN (SELECT tapid FROM tap) FROM pay_window
    UNION ALL SELECT 4, last_tap, last_tap IN (SELECT tapid FROM tap) FROM pay_window
    UNION ALL SELECT 5, tap_id, tap_id IN (SELECT tapid FROM tap) FROM tickets
    UNION ALL SELECT 6, pay_window_id::VARCHAR, pay_window_id IN (SELECT pwid FROM pay_window) FROM auth_tx
    UNION ALL SELECT 7, paywindow_id::VARCHAR, paywindow_id IN (SELECT pwid FROM pay_window) FROM clearing_item
    UNION ALL SELECT 8, clearing_id, clearing_id IN (SELECT cldi_id FROM clearing_item) FROM tickets
    UNION ALL SELECT 9, clearing_day_id, clearing_day_id IN (SELECT cld_id FROM clearing_day) FROM clearing_item
)
SELECT
    link, count(p.number) AS n_rows, count(p.number) - count(target) AS n_null,
    count(target) FILTER (WHERE NOT found) AS n_broken,
    count(DISTINCT target) FILTER (WHERE NOT found) AS n_missing_keys
FROM links l LEFT JOIN pointers p ON p.number = l.number
GROUP BY link
