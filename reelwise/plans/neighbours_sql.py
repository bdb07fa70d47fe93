"""DuckDB reference queries for the ``neighbours`` jobs."""

from reelwise.plans.shared_sql import COSINES_CTE, NEIGHBOURS_CTE, RECENT_RATINGS_CTE

SIMILAR_PAIRS = f"WITH {COSINES_CTE} SELECT * FROM similar_pairs"

RESCORED_PAIRS = f"""
WITH {COSINES_CTE}, {NEIGHBOURS_CTE}
SELECT movie_id, film_id, n.similarity AS stored_similarity, c.similarity AS cosine
FROM neighbours n LEFT JOIN cosines c USING (movie_id, film_id)
"""

NEIGHBOUR_CHANGES = f"""
WITH {COSINES_CTE}, {NEIGHBOURS_CTE}
SELECT movie_id, count(*) FILTER (was.similarity IS NULL) AS added_count,
       count(*) FILTER (fresh.similarity IS NULL) AS removed_count,
       count(was.similarity + fresh.similarity) AS kept_count
FROM neighbours was FULL JOIN similar_pairs fresh USING (movie_id, film_id) GROUP BY ALL
"""

RANKED_NEIGHBOURS = f"""
WITH {NEIGHBOURS_CTE}
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, film_id)::INT AS rank
FROM neighbours SEMI JOIN rating_events USING (movie_id)
"""

SIMILARITY_TO_RECENT = f"""
WITH {RECENT_RATINGS_CTE}, {NEIGHBOURS_CTE}, pairs AS (
    SELECT DISTINCT e.movie_id, r.movie_id AS film_id
    FROM rating_events e JOIN recent r USING (user_id)
)
SELECT movie_id, film_id, coalesce(similarity, 0) AS similarity
FROM pairs LEFT JOIN neighbours USING (movie_id, film_id)
"""

MOVIE_GROUPS = """
WITH RECURSIVE strong AS (
    SELECT movie_id, film_id FROM movie_neighbours WHERE similarity > 0.7 AND movie_id <> film_id
), links AS (
    SELECT * FROM strong UNION SELECT film_id, movie_id FROM strong
), reach AS (
    SELECT movie_id, movie_id AS origin FROM links GROUP BY movie_id HAVING movie_id < min(film_id)
    UNION SELECT film_id, origin FROM reach JOIN links USING (movie_id)
)
SELECT movie_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY movie_id
"""
