"""Reference DuckDB SQL for the expected results of selected corpus queries, over views named after the tables."""

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           CAST(list_dot_product(query.weights, other.weights) AS BIGINT) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

WARC_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM (
    SELECT *, CASE WHEN strlen(payload) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END
                  AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH worded AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), windows AS (
    SELECT item, width, unnest([words[n : n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark)
    WHERE width > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([words[n : n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run
    FROM worded, (SELECT DISTINCT width FROM windows)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS hits, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(first, first + width)) AS place FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits >= len(words), false) AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
"""
