-- Every span of every document is compared with every window of the same length.
WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents
    UNION ALL SELECT item_id, text, true FROM benchmark
),
split AS (
    SELECT
        id,
        is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND size > 0),
spans AS (
    SELECT
        id,
        is_item,
        size,
        unnest(range(len(words) - size + 1)) AS start,
        unnest([
            array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)
        ]) AS passage
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 13)
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM spans d JOIN spans i USING (passage)
    WHERE i.is_item AND NOT d.is_item
),
totals AS (
    SELECT id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
    FROM hits
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
