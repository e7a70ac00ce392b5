"""DuckDB SQL reference implementation of the decontamination query."""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), places AS (
    SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM split
), ahead AS (
    SELECT *, list(word) OVER ten AS next
    FROM places WINDOW ten AS (PARTITION BY doc_id, item_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT DISTINCT item_id, len(next) AS size, array_to_string(next, ' ') AS phrase
    FROM ahead WHERE doc_id IS NULL AND len(next) = least(n_words, 10)
), tried AS (
    SELECT doc_id, start, next, unnest((SELECT list(DISTINCT size) FROM windows)) AS size
    FROM ahead WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + windows.size)) AS place
    FROM tried JOIN windows ON array_to_string(next[:tried.size], ' ') = phrase
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
"""
