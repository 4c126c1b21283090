-- Every run of document words, of each length that a window has, is compared with all windows.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
), placed AS (
    SELECT row_id, is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), runs AS (
    SELECT row_id, is_item, id, n_words, start, size, array_to_string(ahead[1:size], ' ') AS run
    FROM (
        SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM placed
    ) JOIN sizes ON size <= len(ahead)
), hits AS (
    SELECT doc.row_id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM runs doc JOIN runs item USING (run)
    WHERE NOT doc.is_item AND item.is_item AND item.size = least(item.n_words, 13)
), totals AS (
    SELECT row_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id))) AS items FROM hits GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (row_id)
WHERE NOT is_item
