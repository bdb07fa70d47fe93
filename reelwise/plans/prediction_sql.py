"""DuckDB reference queries for the ``prediction`` jobs."""

from reelwise.plans.shared_sql import (
    GENRE_MEMBERS_CTE,
    TOP_FIVE_CTE,
    USABLE_RATINGS_CTE,
    VALID_EVENTS_CTE,
    VECTORS_CTE,
)

_SCORED_CTE = f"""{USABLE_RATINGS_CTE}, {VECTORS_CTE}, scored AS (
    SELECT user_id, movie_id, rating, u.features IS NOT NULL AS knows_user,
           list_dot_product(u.features, m.features) AS predicted, rating - predicted AS miss
    FROM usable LEFT JOIN user_vectors u USING (user_id) LEFT JOIN movie_vectors m USING (movie_id)
)"""

EVENT_PREDICTIONS = f"""
WITH {VECTORS_CTE}
SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS predicted
FROM (SELECT DISTINCT user_id, movie_id FROM rating_events)
JOIN user_vectors u USING (user_id) JOIN movie_vectors m USING (movie_id)
"""

OBSERVED_AND_PREDICTED = f"""
WITH {_SCORED_CTE}
SELECT user_id, movie_id, rating AS observed, predicted FROM scored WHERE predicted IS NOT NULL
"""

OVERALL_ERROR = f"""
WITH {_SCORED_CTE}
SELECT count(miss) AS scored_rows, count(*) - count(miss) AS unscored_rows,
       sqrt(avg(miss * miss)) AS rmse
FROM scored
"""

ERROR_BY_GENRE = f"""
WITH {_SCORED_CTE}, {GENRE_MEMBERS_CTE}
SELECT genre, count(*) AS scored_rows, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mean_error
FROM scored JOIN members USING (movie_id) WHERE miss IS NOT NULL GROUP BY ALL
"""

ERROR_BY_ACTIVITY = f"""
WITH {_SCORED_CTE}, bands AS (
    SELECT user_id, pow(10, floor(log10(count(*) + 0.5)))::BIGINT AS band FROM usable GROUP BY ALL
)
SELECT band, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (NOT knows_user) AS no_user_rows,
       count(*) FILTER (knows_user AND miss IS NULL) AS no_movie_rows,
       count(miss) AS scored_rows, sqrt(avg(miss * miss)) AS rmse
FROM scored JOIN bands USING (user_id) GROUP BY ALL
"""

TOP_MOVIES = f"WITH {TOP_FIVE_CTE} SELECT * FROM top_five"

TOP_UNSEEN_MOVIES = f"""
WITH {TOP_FIVE_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
       movie_id, title, score
FROM all_scores JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 5
"""

LIST_QUALITY = f"""
WITH {TOP_FIVE_CTE}, {VALID_EVENTS_CTE}, liked AS (
    SELECT DISTINCT user_id, movie_id FROM valid_events SEMI JOIN user_vectors USING (user_id)
    WHERE rating > 3
), most_rated AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id QUALIFY rank <= 5
), placed AS (
    SELECT 'model' AS method, user_id, rank FROM liked LEFT JOIN top_five USING (user_id, movie_id)
    UNION ALL SELECT 'popular', user_id, rank FROM liked LEFT JOIN most_rated USING (movie_id)
), per_user AS (
    SELECT method, user_id, count(*) AS likes, count(rank) AS hits,
           coalesce(1 / min(rank), 0) AS reciprocal
    FROM placed GROUP BY ALL
)
SELECT method, count(user_id) AS user_count, coalesce(sum(hits), 0)::BIGINT AS hit_count,
       sum(hits) / (5 * count(user_id)) AS precision_at_5, avg(hits / likes) AS recall_at_5,
       avg(reciprocal) AS mrr
FROM (VALUES ('model'), ('popular')) methods (method) LEFT JOIN per_user USING (method)
GROUP BY method
"""
