"""DuckDB reference queries that compute the expected results of selected jobs for tests."""

BENCHMARK_HITS = r"""
WITH texts AS (
    SELECT 'document' AS origin, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT origin, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
items AS (SELECT *, least(len(words), 10) AS width FROM split WHERE origin = 'item' AND len(words) > 0),
searched AS (
    FROM items UNION ALL FROM split, (SELECT DISTINCT width FROM items) WHERE origin = 'document'
),
placed AS (
    SELECT origin, id, width, generate_subscripts(words, 1) AS first, unnest(words) AS word FROM searched
),
windows AS (
    SELECT origin, id, width, first, string_agg(word, ' ') OVER ahead AS run
    FROM placed
    WINDOW ahead AS (
        PARTITION BY origin, id, width ORDER BY first ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    )
    QUALIFY count(*) OVER ahead = width
),
occurrences AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.first, d.first + d.width)) AS word
    FROM windows d JOIN windows i USING (run) WHERE d.origin = 'document' AND i.origin = 'item'
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM occurrences GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE origin = 'document'
"""
