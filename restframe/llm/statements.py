"""Reference DuckDB SQL for the nearest-vector and repeated-passage jobs, over the same input tables."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM places
),
repeats AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
