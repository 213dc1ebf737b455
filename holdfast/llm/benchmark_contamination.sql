WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, row_no, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hit_words AS (
    SELECT d.row_no, i.id::VARCHAR AS item_id, unnest(range(d.start, d.start + d.size)) AS position
    FROM windows d JOIN windows i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
), hits AS (
    SELECT row_no, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE NOT is_item
