-- The words of each document that lie in a window of ten words of a benchmark item, or in a whole shorter item.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark),
split AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
placed AS (
    SELECT doc_id, item_id, text_no, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed),
windows AS (SELECT item_id, run FROM ahead WHERE doc_id IS NULL AND place <= greatest(n_words - 9, 1)),
probes AS (
    SELECT doc_id, place, run[1:width] AS run
    FROM ahead JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON len(run) >= width
    WHERE doc_id IS NOT NULL),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit FROM probes JOIN windows USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
