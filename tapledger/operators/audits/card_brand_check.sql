WITH matched AS (
    SELECT w.pwid, w.oper_id, c.masked_pan, w.brand_proc, p.entry.aid_bin AS aid_bin, p.entry.brand AS expected_brand
    FROM pay_window w
    JOIN operators o ON o.oper_id = w.oper_id
    JOIN card_token c ON c.id = w.token_id AND c.masked_pan IS NOT NULL
    LEFT JOIN (SELECT oper_id, unnest(aid_bins) AS entry FROM operators) p
        ON p.oper_id = w.oper_id AND p.entry.brand IS NOT NULL AND starts_with(c.masked_pan, p.entry.aid_bin)
    QUALIFY row_number() OVER (PARTITION BY w.pwid ORDER BY length(p.entry.aid_bin) DESC, p.entry.brand) = 1
)
SELECT *, CASE WHEN aid_bin IS NULL THEN 'no_prefix' ELSE 'wrong_brand' END AS finding
FROM matched
WHERE aid_bin IS NULL OR brand_proc IS NULL OR brand_proc <> expected_brand
