"""DuckDB reference queries for the ``scoring`` jobs, evaluated per event."""

from reelwise.plans.shared_sql import (
    COSINES_CTE,
    NEIGHBOURS_CTE,
    RECENT_RATINGS_CTE,
    build_list_as_of_query,
    unpack_rated_items,
)

_DISTINCT_EVENTS_CTE = "each_event AS (SELECT DISTINCT * FROM rating_events)"

_CANDIDATES_CTE = """candidates AS (
    SELECT e.*, film_id, similarity FROM each_event e JOIN neighbours USING (movie_id)
    WHERE NOT EXISTS (FROM ratings r WHERE r.user_id = e.user_id AND r.movie_id = film_id)
)"""

_RATING_HISTORY_CTE = f"""{RECENT_RATINGS_CTE}, taste AS (
    SELECT event_id, r.rank, r.movie_id, r.rating FROM each_event JOIN recent r USING (user_id)
)"""

_EVIDENCE_CTE = f"""{_CANDIDATES_CTE}, evidence AS (
    SELECT event_id, c.user_id, c.received_at, c.film_id, t.rank AS recent_rank,
           t.movie_id AS recent_movie_id, t.rating, n.similarity, t.rating * n.similarity AS weight
    FROM candidates c JOIN taste t USING (event_id)
    JOIN neighbours n ON n.movie_id = c.film_id AND n.film_id = t.movie_id AND n.similarity > 0.7
)"""

_SCORES_CTE = f"""{_EVIDENCE_CTE}, terms AS (
    SELECT event_id, user_id, received_at, film_id, avg(weight) AS mean_weight,
           count(*) FILTER (rating > 3)::INT AS liked_count,
           count(*) FILTER (rating <= 3)::INT AS other_count
    FROM evidence GROUP BY ALL
), scores AS (
    SELECT *,
           mean_weight + log10(greatest(liked_count, 1)) - log10(greatest(other_count, 1)) AS score
    FROM terms
)"""

_RANK_EXPR = "row_number() OVER (PARTITION BY event_id ORDER BY round(score, 6) DESC, film_id)::INT"


def build_list_rankings_query(ctes: str, writes_table: str) -> str:
    """Build a query that ranks candidates per event using the recent lists in ``writes_table``.

    ``ctes`` must define ``each_event``.
    """
    return f"""
    WITH {ctes}, {NEIGHBOURS_CTE}, event_lists AS (
        SELECT event_id, {build_list_as_of_query("recent", "e.user_id", "e.received_at", writes_table)} AS packed
        FROM each_event e
    ), taste AS {unpack_rated_items("event_lists")}, {_SCORES_CTE}
    SELECT event_id, user_id, film_id, score, {_RANK_EXPR} AS rank FROM scores
    """


UNSEEN_CANDIDATES = f"""
WITH {_DISTINCT_EVENTS_CTE}, {NEIGHBOURS_CTE}, {_CANDIDATES_CTE}
SELECT event_id, user_id, film_id, similarity FROM candidates
"""

CANDIDATE_EVIDENCE = f"""
WITH {_DISTINCT_EVENTS_CTE}, {NEIGHBOURS_CTE}, {_RATING_HISTORY_CTE}, {_EVIDENCE_CTE}
SELECT * EXCLUDE (user_id, received_at) FROM evidence
"""

CANDIDATE_SCORES = f"""
WITH {_DISTINCT_EVENTS_CTE}, {NEIGHBOURS_CTE}, {_RATING_HISTORY_CTE}, {_SCORES_CTE}
SELECT DISTINCT ON (user_id, film_id) * EXCLUDE (event_id, received_at) FROM scores
"""

RANKINGS_BY_LISTS = build_list_rankings_query(_DISTINCT_EVENTS_CTE, "list_writes")

RANKINGS_BY_HISTORY = f"""
WITH {_DISTINCT_EVENTS_CTE}, {NEIGHBOURS_CTE}, {_RATING_HISTORY_CTE}, {_SCORES_CTE}
SELECT event_id, user_id, film_id, score, {_RANK_EXPR} AS rank FROM scores
"""

RANKINGS_BY_VECTORS = f"""
WITH {_DISTINCT_EVENTS_CTE}, {COSINES_CTE}, neighbours AS (FROM similar_pairs), {_RATING_HISTORY_CTE}, {_SCORES_CTE}
SELECT event_id, film_id, score, {_RANK_EXPR} AS rank FROM scores
"""

REPLAYED_RANKINGS = f"""
WITH {_DISTINCT_EVENTS_CTE}, {NEIGHBOURS_CTE}, {RECENT_RATINGS_CTE}, earlier AS (
    SELECT e.event_id, p.movie_id, p.rating::DOUBLE AS rating, p.received_at, p.event_id AS sent_as
    FROM each_event e JOIN each_event p
      ON p.user_id = e.user_id AND (p.received_at, p.event_id) < (e.received_at, e.event_id)
), entries AS (
    SELECT *, 0 AS history_rank FROM earlier WHERE isfinite(rating)
    UNION ALL BY NAME
    SELECT event_id, r.movie_id, r.rating, r.rank AS history_rank
    FROM each_event JOIN recent r USING (user_id)
), taste AS (
    SELECT event_id, movie_id, rating, row_number() OVER (
        PARTITION BY event_id ORDER BY history_rank, received_at DESC, sent_as DESC
    ) AS rank
    FROM entries QUALIFY rank <= 5
), {_SCORES_CTE}
SELECT event_id, film_id, score, {_RANK_EXPR} AS rank FROM scores s
WHERE NOT EXISTS (FROM earlier p WHERE p.event_id = s.event_id AND p.movie_id = s.film_id)
"""
