SELECT pwid, open_dttm, vs, oper_id, brand_proc, stage
FROM pay_window
WHERE vs IS NOT NULL AND oper_id IS NOT NULL
QUALIFY count(*) FILTER (WHERE open_dttm BETWEEN '2025-02-01 00:00:00' AND '2025-03-11 23:59:59')
    OVER (PARTITION BY oper_id, vs) > 1
ORDER BY open_dttm DESC NULLS LAST, vs, pwid
LIMIT 10000
