"""DuckDB SQL reference queries for the final tables of the ``streams`` jobs.

A streaming job whose final table matches a batch job's output reuses that job's query.
"""

from reelwise.plans.scoring_sql import build_list_rankings_query
from reelwise.plans.shared_sql import (
    RECENT_RATINGS_CTE,
    VALID_EVENTS_CTE,
    VECTORS_CTE,
    to_year_month,
)

ACCEPTED_EVENTS = f"""
WITH {VALID_EVENTS_CTE}
SELECT * EXCLUDE (received_at), {to_year_month("rated_at")} AS year_month FROM valid_events
"""

TRENDING_CHARTS = f"""
WITH {VALID_EVENTS_CTE}, windowed AS (
    SELECT movie_id, (rated_at // 3600 + unnest(range(1, 25))) * 3600 AS window_end
    FROM valid_events
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, movie_id)::INT AS rank,
       movie_id, count(*) AS rating_count
FROM windowed GROUP BY window_end, movie_id QUALIFY rank <= 10
"""

HOURLY_ERRORS = f"""
WITH {VALID_EVENTS_CTE}, {VECTORS_CTE}, misses AS (
    SELECT rated_at, rating - list_dot_product(u.features, m.features) AS miss
    FROM valid_events
    LEFT JOIN user_vectors u USING (user_id) LEFT JOIN movie_vectors m USING (movie_id)
)
SELECT rated_at // 3600 * 3600 AS hour_start, count(*) AS event_count, count(miss) AS scored_count,
       sqrt(avg(miss * miss)) AS rmse
FROM misses GROUP BY ALL
"""

FINAL_LISTS = """
SELECT list_name, user_id, packed, written_at + 86400 AS expires_at FROM list_writes
QUALIFY expires_at > max(written_at) OVER () AND 1 = row_number() OVER (
    PARTITION BY list_name, user_id ORDER BY written_at DESC, write_id DESC
)
"""

_LIVE_WRITES_CTE = f"""{VALID_EVENTS_CTE}, {RECENT_RATINGS_CTE}, each_event AS (FROM valid_events), entries AS (
    SELECT e.event_id, p.movie_id, p.rating, 0 AS rank, p.received_at, p.event_id AS sent_as
    FROM each_event e JOIN each_event p
      ON p.user_id = e.user_id AND (p.received_at, p.event_id) <= (e.received_at, e.event_id)
    UNION ALL BY NAME
    SELECT event_id, r.movie_id, r.rating, r.rank FROM each_event JOIN recent r USING (user_id)
), new_lists AS (
    SELECT event_id,
           list(movie_id || ':' || rating ORDER BY rank, received_at DESC, sent_as DESC) AS items
    FROM entries GROUP BY ALL
), live_writes AS (
    SELECT * FROM list_writes
    UNION ALL
    SELECT event_id, user_id, 'recent', array_to_string(items[:5], ','), received_at + 1
    FROM each_event JOIN new_lists USING (event_id)
)"""

RANKINGS_BY_LIVE_LISTS = build_list_rankings_query(_LIVE_WRITES_CTE, "live_writes")
