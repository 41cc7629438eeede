-- Leaves out new_vs: any unused reference will do.
SELECT cldi_id, lower(token) AS token, vs AS old_vs, vs IS NULL AND 1 < (
    SELECT count(*) FROM clearing_item o JOIN clearing_day d ON d.cld_id = o.clearing_day_id
    WHERE o.vs IS NULL AND lower(o.token) = lower(i.token) AND d.business_date BETWEEN '2025-02-26' AND '2025-02-28'
) AS changed
FROM clearing_item i
