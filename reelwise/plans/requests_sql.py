"""DuckDB reference queries for the ``requests`` jobs, evaluated per request."""

from reelwise.plans.shared_sql import (
    GENRE_LIST_EXPR,
    LIVE_LISTS_CTE,
    TOP_FIVE_CTE,
    VALID_EVENTS_CTE,
    build_list_as_of_query,
    unpack_movie_items,
    unpack_rated_items,
)

_RECOMMENDED_LIST_EXPR = (
    f"list(struct_pack(movie_id, title, genres := {GENRE_LIST_EXPR}) ORDER BY rank)"
)

_SHOWN_CTE = f"""request_lists AS (
    SELECT request_id, {build_list_as_of_query("recs", "r.user_id", "r.requested_at")} AS packed
    FROM user_requests r
), first_places AS (
    SELECT request_id, movie_id, min(rank) AS place FROM {unpack_movie_items("request_lists")} GROUP BY ALL
), shown AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS rank
    FROM first_places JOIN movies USING (movie_id)
)"""


def _build_list_writes_query(list_name: str) -> str:
    return f"(SELECT write_id, user_id, packed FROM list_writes WHERE list_name = '{list_name}')"


LISTS_PER_REQUEST = f"""
SELECT request_id, user_id, {build_list_as_of_query("recs", "r.user_id", "r.requested_at")} AS recs_packed,
       {build_list_as_of_query("recent", "r.user_id", "r.requested_at")} AS recent_packed
FROM user_requests r
"""

REPLIES = f"""
WITH {_SHOWN_CTE}, nested AS (SELECT request_id, {_RECOMMENDED_LIST_EXPR} AS movies FROM shown GROUP BY ALL)
SELECT request_id, user_id, coalesce(movies, []) AS recommended
FROM user_requests LEFT JOIN nested USING (request_id)
"""

REPLY_LOG = f"""
WITH {_SHOWN_CTE}
SELECT request_id, user_id, coalesce(rank, 0) AS rank, movie_id, title
FROM user_requests LEFT JOIN shown USING (request_id)
"""

REPLIES_WITH_FALLBACK = f"""
WITH {_SHOWN_CTE}, chart AS (
    SELECT movie_id, count(*) AS rating_count FROM ratings JOIN movies USING (movie_id) GROUP BY ALL
), unanswered AS (
    SELECT * FROM user_requests ANTI JOIN shown USING (request_id)
), popular AS (
    SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY rating_count DESC, movie_id) AS rank
    FROM (SELECT DISTINCT user_id FROM unanswered) u, chart c
    WHERE NOT EXISTS (FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = c.movie_id)
    QUALIFY rank <= 5
)
SELECT request_id, rank, movie_id, 'stored' AS origin FROM shown
UNION ALL
SELECT request_id, rank::INT, movie_id, 'popular' FROM unanswered JOIN popular USING (user_id)
"""

PREVIEWED_REPLIES = f"""
WITH {TOP_FIVE_CTE}
SELECT user_id, {_RECOMMENDED_LIST_EXPR} AS recommended
FROM top_five JOIN movies USING (movie_id) GROUP BY ALL
"""

HOURLY_HIT_RATE = """
WITH ages AS (
    SELECT user_id, requested_at, requested_at - (
        SELECT max(written_at) FROM list_writes w
        WHERE list_name = 'recs' AND w.user_id = r.user_id AND written_at <= requested_at
    ) AS age
    FROM user_requests r
)
SELECT floor(requested_at / 3600)::BIGINT * 3600 AS hour_start, count(*) AS request_count,
       count(DISTINCT user_id) AS user_count, count(*) FILTER (age < 86400) AS live_count,
       count(*) FILTER (age >= 86400) AS expired_count, count(*) - count(age) AS unknown_count
FROM ages GROUP BY ALL
"""

EXPOSURE = f"""
WITH {LIVE_LISTS_CTE}, live AS (SELECT user_id, packed FROM live_lists WHERE list_name = 'recs')
SELECT movie_id, count(DISTINCT user_id) AS list_count, count(*) FILTER (rank = 1) AS first_count,
       count(DISTINCT user_id) / (SELECT nullif(count(*), 0) FROM live) AS list_share,
       (SELECT count(*) FROM ratings r WHERE r.movie_id = m.movie_id) AS rating_count
FROM movies m LEFT JOIN {unpack_movie_items("live")} USING (movie_id) GROUP BY m.movie_id
"""

RECENT_ITEMS = f"SELECT * FROM {unpack_rated_items(_build_list_writes_query('recent'))}"

RECOMMENDED_ITEMS = (
    f"SELECT * FROM {unpack_movie_items(_build_list_writes_query('recs'))}"
)

UPTAKE_BY_DAY_AND_RANK = f"""
WITH {_SHOWN_CTE}, {VALID_EVENTS_CTE}, showings AS (
    SELECT request_id, user_id, requested_at, rank, movie_id
    FROM user_requests JOIN shown USING (request_id)
), credits AS (
    SELECT request_id, rank, rating FROM valid_events JOIN showings USING (user_id, movie_id)
    WHERE received_at - requested_at BETWEEN 1 AND 86400
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY requested_at DESC, request_id DESC
    ) = 1
), credited AS (
    SELECT request_id, rank, max(rating) AS best FROM credits GROUP BY ALL
)
SELECT floor(requested_at / 86400)::BIGINT * 86400 AS day_start, rank, count(*) AS shown_count,
       count(best) AS rated_count, count(*) FILTER (best > 3) AS liked_count
FROM showings LEFT JOIN credited USING (request_id, rank) GROUP BY ALL
"""
