WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id, least(len(words), 10) AS length,
        unnest([array_to_string(words[i:i + 9], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id, length, unnest(generate_series(1, len(words) - length + 1)) AS start,
        unnest([array_to_string(words[i:i + length - 1], ' ')
            FOR i IN generate_series(1, len(words) - length + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT length FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(start, start + length)) AS word
    FROM document_windows d JOIN item_windows i USING (phrase, length)
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
