WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
