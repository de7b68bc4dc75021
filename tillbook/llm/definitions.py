"""Reference DuckDB SQL that the tests use to verify the results of some corpus queries."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sized AS (
    SELECT *, unnest(CASE WHEN is_item THEN [least(len(words), 10)]
        ELSE (SELECT list(DISTINCT least(len(words), 10)) FROM split WHERE is_item) END) AS size
    FROM split
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i : i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM sized WHERE size > 0
), hit_words AS (
    SELECT document.id AS doc_id, CAST(item.id AS VARCHAR) AS item_id,
        unnest(range(document.start, document.start + document.size)) AS place
    FROM windows document JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT document.is_item
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""
