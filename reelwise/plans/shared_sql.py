"""Common table expressions shared by the DuckDB reference queries.

The SQL is deliberately naive: it defines the expected results and is not designed to scale.
"""

NOW = 1719964800

USABLE_RATINGS_CTE = """usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

RECENT_RATINGS_CTE = f"""{USABLE_RATINGS_CTE}, recent AS (
    SELECT user_id,
           row_number() OVER (
               PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id, rating DESC
           )::INT AS rank,
           movie_id, rating, rated_at
    FROM usable QUALIFY rank <= 5
)"""

VALID_EVENTS_CTE = """valid_events AS (
    SELECT DISTINCT event_id, user_id, movie_id, rating::DOUBLE AS rating,
           TRY_CAST(sent_at AS BIGINT) AS rated_at, received_at
    FROM rating_events
    WHERE user_id <> 0 AND movie_id <> 0 AND rating BETWEEN 0.5 AND 5
      AND regexp_full_match(sent_at, '[0-9]{1,10}')
)"""

GENRE_MEMBERS_CTE = """members AS (
    SELECT genre, movie_id FROM movies JOIN genre_labels ON contains(lower(genres), lower(genre))
)"""

NEIGHBOURS_CTE = """neighbours AS (
    SELECT movie_id, film_id, max(similarity) AS similarity FROM movie_neighbours GROUP BY ALL
)"""


def _build_valid_vectors_query(table: str) -> str:
    finite_features = "[x FOR x IN t.features IF isfinite(x)]"
    return f"""(
        SELECT * REPLACE ({finite_features} AS features) FROM {table} t
        WHERE len(t.features) = 25 AND len({finite_features}) = 25
    )"""


MOVIE_VECTORS_CTE = f"movie_vectors AS {_build_valid_vectors_query('movie_factors')}"

VECTORS_CTE = (
    f"user_vectors AS {_build_valid_vectors_query('user_factors')}, {MOVIE_VECTORS_CTE}"
)

COSINES_CTE = f"""{MOVIE_VECTORS_CTE}, directed AS (
    SELECT *, sqrt(list_dot_product(features, features)) AS norm FROM movie_vectors WHERE norm > 0
), cosines AS (
    SELECT a.movie_id, b.movie_id AS film_id,
           list_dot_product(a.features, b.features) / (a.norm * b.norm) AS similarity
    FROM directed a, directed b
), similar_pairs AS (
    SELECT * FROM cosines WHERE movie_id <> film_id AND similarity > 0.6
)"""

TOP_FIVE_CTE = f"""{VECTORS_CTE}, all_scores AS (
    SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score
    FROM user_vectors u, movie_vectors m
), top_five AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
           movie_id, score
    FROM all_scores QUALIFY rank <= 5
)"""

LIVE_LISTS_CTE = f"""live_lists AS (
    SELECT list_name, user_id, packed, written_at + 86400 AS expires_at
    FROM list_writes WHERE written_at <= {NOW}
    QUALIFY expires_at > {NOW} AND 1 = row_number() OVER (
        PARTITION BY list_name, user_id ORDER BY written_at DESC, write_id DESC
    )
)"""

MEAN_RATING_EXPR = "avg(rating) FILTER (isfinite(rating))"

GENRE_LIST_EXPR = (
    "if(rtrim(genres, '|') <> '', string_split(rtrim(genres, '|'), '|'), [])"
)


def to_year_month(epoch_seconds: str, zone: str = "UTC") -> str:
    """Build SQL that converts epoch seconds to year * 100 + month, null outside years 1 to 9999."""
    local_ts = f"timezone('{zone}', try(to_timestamp({epoch_seconds})))"
    return f"""CASE WHEN year({local_ts}) BETWEEN 1 AND 9999
               THEN year({local_ts}) * 100 + month({local_ts}) END::INT"""


def cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts ``expr`` to ``data_type`` if it fully matches ``pattern``, else null."""
    return f"TRY_CAST(if(regexp_full_match({expr}, '{pattern}'), {expr}, NULL) AS {data_type})"


def parse_strict_integer(expr: str) -> str:
    """Build SQL that parses ASCII digits with an optional minus sign as BIGINT, else null."""
    return cast_if_matches(expr, "-?[0-9]+", "BIGINT")


def build_list_as_of_query(
    list_name: str, user_id_col: str, as_of_col: str, writes_table: str = "list_writes"
) -> str:
    """Build a subquery for the user's latest unexpired packed list as of the given time."""
    return f"""(
        SELECT w.packed FROM {writes_table} w
        WHERE w.list_name = '{list_name}' AND w.user_id = {user_id_col}
          AND w.written_at <= {as_of_col} AND w.written_at > {as_of_col} - 86400
        ORDER BY w.written_at DESC, w.write_id DESC LIMIT 1
    )"""


def _unpack_items(relation: str) -> str:
    return f"""(
        SELECT * EXCLUDE (packed), unnest(string_split(packed, ',')) AS item,
               generate_subscripts(string_split(packed, ','), 1)::INT AS rank
        FROM {relation}
    )"""


def unpack_movie_items(relation: str) -> str:
    """Build a subquery that explodes the ``packed`` column into (rank, movie_id) rows."""
    return f"""(
        SELECT * EXCLUDE (item), {parse_strict_integer("item")} AS movie_id
        FROM {_unpack_items(relation)} WHERE movie_id IS NOT NULL
    )"""


def unpack_rated_items(relation: str) -> str:
    """Build a subquery that explodes the ``packed`` column into (rank, movie_id, rating) rows."""
    return rf"""(
        SELECT * EXCLUDE (item), TRY_CAST(split_part(item, ':', 1) AS BIGINT) AS movie_id,
               TRY_CAST(split_part(item, ':', 2) AS DOUBLE) AS rating
        FROM {_unpack_items(relation)}
        WHERE regexp_full_match(item, '-?[0-9]+:-?[0-9]+(\.[0-9]+)?') AND movie_id IS NOT NULL
    )"""
