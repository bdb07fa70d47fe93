"""DuckDB SQL reference queries for the ``statistics`` jobs."""

from reelwise.plans.shared_sql import (
    GENRE_LIST_EXPR,
    MEAN_RATING_EXPR,
    GENRE_MEMBERS_CTE,
    RECENT_RATINGS_CTE,
    USABLE_RATINGS_CTE,
    VALID_EVENTS_CTE,
    to_year_month,
)

_DATED_RATINGS_CTE = (
    f"dated AS (SELECT *, {to_year_month('rated_at')} AS year_month FROM ratings)"
)

RATING_COUNTS = (
    "SELECT movie_id, count(movie_id) AS rating_count FROM ratings GROUP BY ALL"
)

MONTHLY_COUNTS = f"""
WITH {_DATED_RATINGS_CTE}
SELECT year_month, movie_id, count(movie_id) AS rating_count FROM dated GROUP BY ALL
"""

AVERAGE_RATINGS = (
    f"SELECT movie_id, {MEAN_RATING_EXPR} AS avg_rating FROM ratings GROUP BY ALL"
)

MOVIES_WITH_AVERAGE = f"SELECT * FROM movies JOIN ({AVERAGE_RATINGS}) USING (movie_id)"

GENRE_MEMBERS = f"WITH {GENRE_MEMBERS_CTE} SELECT * FROM members"

GENRE_CHARTS_WITH_COUNTS = f"""
WITH {GENRE_MEMBERS_CTE}, means AS (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
    FROM ratings WHERE isfinite(rating) GROUP BY ALL
)
SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY round(avg_rating, 9) DESC, movie_id
       )::INT AS rank,
       movie_id, rating_count, avg_rating
FROM members JOIN means USING (movie_id) QUALIFY rank <= 10
"""

GENRE_CHARTS = f"SELECT * EXCLUDE (rating_count) FROM ({GENRE_CHARTS_WITH_COUNTS})"

NESTED_GENRE_CHARTS = f"""
SELECT genre, list(struct_pack(movie_id, avg_rating) ORDER BY rank) AS top_movies
FROM ({GENRE_CHARTS}) GROUP BY ALL
"""

GENRE_TRENDS = f"""
WITH {_DATED_RATINGS_CTE}, {GENRE_MEMBERS_CTE}, monthly AS (
    SELECT genre, year_month, count(*) AS rating_count, {MEAN_RATING_EXPR} AS avg_rating
    FROM dated JOIN members USING (movie_id) WHERE year_month IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(p.rating_count, 0) AS previous_count
FROM monthly m LEFT JOIN monthly p
  ON p.genre = m.genre AND p.year_month = m.year_month - if(m.year_month % 100 = 1, 89, 1)
"""

USER_GENRE_PROFILES = f"""
WITH {USABLE_RATINGS_CTE}, {GENRE_MEMBERS_CTE}
SELECT user_id, genre, count(*) AS rating_count, count(*) FILTER (rating > 3) AS liked_count,
       avg(rating) AS avg_rating
FROM usable JOIN members USING (movie_id) GROUP BY ALL
"""

EXACT_AUDIENCE = f"""
WITH {_DATED_RATINGS_CTE}, {GENRE_MEMBERS_CTE}
SELECT genre, coalesce(year_month, 0) AS year_month, count(*) AS rating_count,
       count(DISTINCT user_id) AS user_count
FROM dated JOIN members USING (movie_id) WHERE year_month IS NOT NULL AND user_id IS NOT NULL
GROUP BY genre, ROLLUP (year_month)
"""

MONTHLY_CHARTS = f"""
WITH {_DATED_RATINGS_CTE}, monthly AS (
    SELECT year_month, movie_id, title, count(*) AS rating_count, {MEAN_RATING_EXPR} AS avg_rating
    FROM dated JOIN movies USING (movie_id) WHERE year_month IS NOT NULL GROUP BY ALL
)
SELECT year_month,
       row_number() OVER (
           PARTITION BY year_month ORDER BY rating_count DESC, movie_id
       )::INT AS rank,
       movie_id, title, rating_count, avg_rating
FROM monthly QUALIFY rank <= 10
"""

MOVIE_PROFILES = f"""
WITH votes AS (
    SELECT movie_id, lower(trim(tag_text, ' ')) AS tag, count(DISTINCT user_id) AS users
    FROM movie_tags WHERE user_id IS NOT NULL AND tag <> '' GROUP BY ALL
), leading_tags AS (
    SELECT movie_id, list(tag ORDER BY users DESC, tag)[:3] AS top_tags FROM votes GROUP BY ALL
), rated AS (
    SELECT movie_id, count(*) AS rating_count, {MEAN_RATING_EXPR} AS avg_rating FROM ratings GROUP BY ALL
)
SELECT movie_id, title, coalesce(rating_count, 0) AS rating_count, avg_rating,
       coalesce(top_tags, []) AS top_tags
FROM movies LEFT JOIN rated USING (movie_id) LEFT JOIN leading_tags USING (movie_id)
"""

GENRE_LISTS = f"SELECT movie_id, {GENRE_LIST_EXPR} AS genre_list FROM movies"

MONTHS_BY_ZONE = f"""
SELECT {to_year_month("rated_at")} AS utc_month,
       {to_year_month("rated_at", "America/New_York")} AS local_month, count(*) AS row_count
FROM ratings GROUP BY ALL
"""

MOVIES_WITH_EVENTS = "SELECT * FROM movies SEMI JOIN rating_events USING (movie_id)"

SEEN_MOVIES = """
SELECT DISTINCT user_id, movie_id FROM ratings SEMI JOIN user_requests USING (user_id)
WHERE movie_id IS NOT NULL
"""

RECENT_RATINGS = f"WITH {RECENT_RATINGS_CTE} SELECT * FROM recent"

MOVIE_TOTALS = f"""
WITH {VALID_EVENTS_CTE}, everything AS (
    SELECT * FROM ratings WHERE movie_id IS NOT NULL UNION ALL BY NAME SELECT * FROM valid_events
)
SELECT movie_id, count(*) AS rating_count, count(event_id) AS added_count,
       {MEAN_RATING_EXPR} AS avg_rating
FROM everything GROUP BY ALL
"""

COMBINED_STATISTICS = f"""
SELECT table_name, genre, year_month, movie_id, rank, rating_count, avg_rating FROM (
    SELECT 'rating_counts' AS table_name, * FROM ({RATING_COUNTS})
    UNION ALL BY NAME SELECT 'monthly_rating_counts' AS table_name, * FROM ({MONTHLY_COUNTS})
    UNION ALL BY NAME SELECT 'average_rating' AS table_name, * FROM ({AVERAGE_RATINGS})
    UNION ALL BY NAME SELECT 'genre_top_k' AS table_name, * FROM ({GENRE_CHARTS})
)
"""
