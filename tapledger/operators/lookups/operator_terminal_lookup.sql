SELECT oper_id, t.id AS term_id, code, name, type, entity_type, max(t.last_call_dttm) AS last_call_dttm
FROM (SELECT *, unnest(terminals) AS t FROM operators)
WHERE code = 'OSKDRO' AND t.id = 'OSKDRO-0007'
GROUP BY ALL
