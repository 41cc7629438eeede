SELECT oper_id, count(t.tapid) AS n_dropped, count(*) - count(t.tapid) AS n_kept
FROM tap_temp q
LEFT JOIN (SELECT DISTINCT tapid FROM tap) t ON t.tapid = q.tapid
GROUP BY oper_id
