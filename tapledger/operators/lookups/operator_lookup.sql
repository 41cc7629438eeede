WITH found AS (
    SELECT 'id' AS matched_by, * FROM operators WHERE oper_id = 307
    UNION ALL SELECT 'name', * FROM operators WHERE lower(name) = 'oskdro city lines'
    UNION ALL SELECT 'type', * FROM operators WHERE type = 4
    UNION ALL SELECT 'entity_type', * FROM operators WHERE lower(entity_type) = 'group'
)
SELECT matched_by, oper_id, code, name, type, entity_type, kafka_send_status FROM found
