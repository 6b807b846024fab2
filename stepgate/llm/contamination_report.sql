WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(w), 10) AS n,
        unnest(list_transform(range(1, greatest(len(w) - 9, 1) + 1), lambda i: array_to_string(w[i:i + 9], ' '))) AS phrase
    FROM words WHERE is_item AND len(w) > 0
), phrases AS (
    SELECT id AS doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
        unnest(list_transform(range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))) AS phrase
    FROM (SELECT id, w, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM words WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word FROM phrases JOIN windows USING (n, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
