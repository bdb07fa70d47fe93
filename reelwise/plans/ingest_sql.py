"""DuckDB reference queries for the ``ingest`` jobs."""

from reelwise.plans.shared_sql import (
    USABLE_RATINGS_CTE,
    VALID_EVENTS_CTE,
    cast_if_matches,
    parse_strict_integer,
)

_RECORDS_CTE = """records AS (
    SELECT dataset, file_name, line_no,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines WHERE trim(line_text) <> ''
)"""


def _parse_integer(expr: str) -> str:
    return cast_if_matches(expr, "[+-]?[0-9]+", "BIGINT")


def _parse_double(expr: str) -> str:
    return cast_if_matches(
        f"trim({expr})", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN", "DOUBLE"
    )


_TYPED_CELLS_CTE = f"""{_RECORDS_CTE}, headers AS (
    SELECT DISTINCT dataset, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS column_name
    FROM records WHERE line_no = 1
), cells AS (
    SELECT h.*, r.line_no, fields[column_no] AS text,
           {_parse_integer("text")} AS whole, {_parse_double("text")} AS number
    FROM headers h LEFT JOIN records r ON r.dataset = h.dataset AND line_no > 1
), column_types AS (
    SELECT dataset, column_name, CASE
        WHEN dataset IN ('ratings', 'tags') THEN
            CASE column_name WHEN 'rating' THEN 'double' WHEN 'tag' THEN 'string' ELSE 'integer' END
        WHEN count(text) = 0 THEN 'string'
        WHEN count(text) = count(whole) THEN 'integer'
        WHEN count(text) = count(number) THEN 'double'
        ELSE 'string' END AS column_type
    FROM cells GROUP BY dataset, column_name
), typed_cells AS (
    SELECT * FROM cells JOIN column_types USING (dataset, column_name)
)"""

STORED_COLUMN_COUNTS = f"""
WITH {_TYPED_CELLS_CTE}, typed_values AS (
    SELECT *, CASE column_type WHEN 'integer' THEN whole::TEXT
                               WHEN 'double' THEN (number + 0)::TEXT ELSE text END AS value
    FROM typed_cells
)
SELECT dataset, column_name, column_type, count(line_no) AS row_count,
       count(value) AS filled_count, count(DISTINCT value) AS distinct_count
FROM typed_values GROUP BY ALL
"""

INFERRED_COLUMN_RANGES = f"""
WITH {_TYPED_CELLS_CTE}
SELECT dataset, column_no, column_name, column_type, count(line_no) - count(text) AS null_count,
       min(number) FILTER (column_type <> 'string') AS min_value,
       max(number) FILTER (column_type <> 'string') AS max_value,
       max(length(text)::INT) FILTER (column_type = 'string') AS max_length
FROM typed_cells WHERE dataset NOT IN ('ratings', 'tags') GROUP BY ALL
"""

DELIVERED_RATINGS = f"""
WITH {_RECORDS_CTE}
SELECT {_parse_integer("fields[1]")} AS user_id, {_parse_integer("fields[2]")} AS movie_id,
       {_parse_double("fields[3]")} AS rating, {_parse_integer("fields[4]")} AS rated_at,
       len(fields) <> 4 OR list_count(fields) <> list_count([user_id, movie_id, rating, rated_at])
           AS malformed
FROM records WHERE dataset = 'ratings' AND line_no > 1
"""

DELIVERED_TAGS = f"""
WITH {_RECORDS_CTE}
SELECT {_parse_integer("fields[1]")} AS user_id, {_parse_integer("fields[2]")} AS movie_id,
       fields[3] AS tag_text, {_parse_integer("fields[4]")} AS tagged_at
FROM records WHERE dataset = 'tags' AND line_no > 1
"""

_RATING_FROM_TEXT = cast_if_matches(
    "(doc->>'rating')", r"-?[0-9]+(\.[0-9]+)?", "DOUBLE"
)

TRAINING_DOCUMENTS = f"""
WITH documents AS (SELECT TRY_CAST(json_text AS JSON) AS doc FROM train_documents)
SELECT if(json_type(doc, '_id') = 'VARCHAR', doc->>'_id', NULL) AS document_id,
       {parse_strict_integer("(doc->>'userId')")} AS user_id,
       {parse_strict_integer("(doc->>'movieId')")} AS movie_id,
       if(json_type(doc, 'rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          TRY_CAST(doc->>'rating' AS DOUBLE), {_RATING_FROM_TEXT}) AS rating,
       if(json_type(doc, 'note') = 'VARCHAR', doc->>'note', NULL) AS note
FROM documents WHERE json_type(doc) = 'OBJECT'
"""

EVENT_STATUSES = f"""
WITH counted AS (
    SELECT event_id, user_id, movie_id, rating AS sent_rating, sent_at, count(*) AS copies
    FROM rating_events GROUP BY ALL
)
SELECT event_id, user_id, movie_id, if(isfinite(sent_rating), sent_rating, NULL)::DOUBLE AS rating,
       {cast_if_matches("sent_at", "[0-9]{1,10}", "BIGINT")} AS rated_at, copies,
       CASE WHEN user_id = 0 THEN 'no_user'
            WHEN movie_id = 0 THEN 'no_movie'
            WHEN sent_rating NOT BETWEEN 0.5 AND 5 THEN 'bad_rating'
            WHEN rated_at IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status
FROM counted
"""

CURRENT_RATINGS = f"""
WITH {USABLE_RATINGS_CTE}, {VALID_EVENTS_CTE}, claims AS (
    SELECT *, 'history' AS origin FROM usable
    UNION ALL BY NAME SELECT *, 'event' AS origin FROM valid_events
)
SELECT user_id, movie_id, rating, rated_at, origin FROM claims
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, origin, event_id DESC, rating DESC
)
"""

MERGED_CATALOGUE = f"""
WITH {_RECORDS_CTE}, delivered AS (
    SELECT {_parse_integer("fields[1]")} AS movie_id, fields[2] AS title, fields[3] AS genres
    FROM records WHERE dataset = 'movies' AND line_no > 1 AND movie_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC)
)
SELECT d.*, CASE WHEN m.movie_id IS NULL THEN 'inserted'
                 WHEN m.title IS DISTINCT FROM d.title THEN 'updated'
                 WHEN m.genres IS DISTINCT FROM d.genres THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM delivered d LEFT JOIN movies m ON m.movie_id = d.movie_id
UNION ALL SELECT *, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)
"""


def _build_audit_query(table: str, value_column: str, time_column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(*) - count(user_id) AS null_users, count(*) - count(movie_id) AS null_movies,
           count(*) - count({value_column}) AS null_values, count(*) - count({time_column}) AS null_times,
           count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unlisted_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS surplus_copies,
           (SELECT count(*) FROM (
               SELECT 1 FROM {table} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
               GROUP BY user_id, movie_id HAVING count(*) > 1
           )) AS repeated_pairs
    FROM {table}"""


INTEGRITY_COUNTS = f"""
{_build_audit_query("ratings", "rating", "rated_at")}
UNION ALL {_build_audit_query("movie_tags", "tag_text", "tagged_at")}
"""
