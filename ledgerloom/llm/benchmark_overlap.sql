WITH split AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, is_item, length, unnest(range(1, len(words) - length + 2)) AS start,
        unnest(list_transform(range(1, len(words) - length + 2),
            lambda n: array_to_string(words[n:n + length - 1], ' '))) AS content
    FROM split JOIN lengths ON NOT is_item OR length = least(len(words), 10)
), hits AS (
    SELECT found.doc_id, wanted.item_id, unnest(range(found.start, found.start + found.length)) AS place
    FROM windows found JOIN windows wanted USING (content)
    WHERE wanted.is_item AND NOT found.is_item
), per_document AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN per_document USING (doc_id)
WHERE NOT is_item
