SELECT DISTINCT tap_id, clearing_id, cldi_id, clearing_day_id, business_date, paywindow_id, vs
FROM ticket_result
LEFT JOIN clearing_item ON cldi_id = clearing_id
WHERE tap_id <> '' AND tap_id IN (
    SELECT regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM file_lines WHERE folder = 'tap_lookup'
)
