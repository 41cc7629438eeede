WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS MATERIALIZED (
    SELECT item_id, words[start:start + 9] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM split WHERE doc_id IS NULL)
    WHERE len(words) > 0
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM (SELECT doc_id, words, unnest((SELECT list(DISTINCT len(passage)) FROM item_windows)) AS size FROM split)
    ) JOIN item_windows ON passage = words[start:start + size - 1]
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
