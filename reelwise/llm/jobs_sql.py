"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), pairs AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT pairs.doc_id, partner
    FROM pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT r.doc_id, partner FROM reachable r JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reachable r WHERE r.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

NEAREST_SIGN_CODES = """
WITH signs AS (
    SELECT vec_id, [
        place FOR place IN generate_series(1, len(embedding))
        IF embedding[place] > 0 AND NOT isnan(embedding[place])
    ] AS positive
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           len(q.positive) + len(c.positive) - 2 * len(list_intersect(q.positive, c.positive))
               AS distance
    FROM signs q, signs c WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INT AS rank,
       vec_id, distance
FROM distances QUALIFY rank <= 10
"""
