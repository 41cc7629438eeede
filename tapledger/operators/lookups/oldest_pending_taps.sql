SELECT oper_id, row_number() OVER (PARTITION BY oper_id ORDER BY server_dttm NULLS FIRST)::INT AS position, server_dttm
FROM tap_temp
WHERE oper_id IS NOT NULL
QUALIFY position <= 10
