"""DuckDB SQL equivalents of selected corpus queries, run against the tables in a data folder."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM places
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.place, doc.place + least(item.n, 13))) AS place
    FROM runs AS doc JOIN runs AS item ON doc.word = item.word AND starts_with(doc.run, item.run)
    WHERE NOT doc.is_item AND item.is_item AND item.place <= greatest(item.n - 12, 1)
), by_document AS (
    SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN by_document USING (id)
WHERE NOT is_item
"""
