"""Jobs that serve requests from the per-user lists and compute serving metrics."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.defaults import RECENT_LIST, RECOMMENDED_LIST, SNAPSHOT_TIME
from reelwise.operators import fallback, popularity, serving, uptake
from reelwise.operators.events import valid_once
from reelwise.plans.prediction import recommend_for_users
from reelwise.sources.tables import read_table, read_tables

__all__ = [
    "lookup_serving",
    "movie_response",
    "recommendation_exposure",
    "recommendation_uptake",
    "serve_recommendations",
    "serve_with_fallback",
    "serving_hit_rate",
    "unpack_recent",
    "unpack_recommendations",
]


def lookup_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user's recommendation and recent-rating lists as of each request's timestamp.

    Returns (request_id, user_id, recs_packed, recent_packed). A list that had expired, or was never
    written, is null.
    """
    requests, writes = read_tables(spark, data_dir, "user_requests", "list_writes")
    requests_with_lists = serving.look_up_lists(
        requests, writes, [RECOMMENDED_LIST, RECENT_LIST]
    )
    return requests_with_lists.select(
        "request_id", "user_id", "recs_packed", "recent_packed"
    )


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the user's active recommendations for each request, enriched with titles and genres.

    Returns (request_id, user_id, recommended), an array of (movie_id, title, genres) in list order.
    Malformed items and unknown movies are skipped. The array is empty if there is no active list.
    """
    return serving.build_replies(
        *read_tables(spark, data_dir, "user_requests", "list_writes", "movies")
    )


def serve_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request, falling back to the most-rated unseen movies if the response is empty.

    Returns (request_id, rank, movie_id, origin), where origin is ``stored`` or ``popular``.
    """
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return fallback.fill_empty_replies(
        serve_recommendations(spark, data_dir), ratings, movies
    )


def movie_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each user's response as if the stored model's recommendations were published.

    Returns (user_id, recommended) for users with at least one catalogue movie in their top five.
    """
    movies = read_table(spark, data_dir, "movies")
    return serving.nest_movie_details(recommend_for_users(spark, data_dir), movies)


def serving_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per hour whose recommendation list was active, expired or missing.

    A high expired count means that lists are not published often enough. Returns (hour_start,
    request_count, user_count, live_count, expired_count, unknown_count).
    """
    return serving.compute_hit_rate(
        *read_tables(spark, data_dir, "user_requests", "list_writes")
    )


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per day and rank, and how many were rated and liked within 24 hours.

    Each valid event is attributed to the latest prior request that served the movie to the user.
    Returns (day_start, rank, shown_count, rated_count, liked_count).
    """
    tables = read_tables(spark, data_dir, "user_requests", "list_writes", "movies")
    events = valid_once(read_table(spark, data_dir, "rating_events"))
    return uptake.aggregate_by_day_and_rank(uptake.build_impressions(*tables), events)


def recommendation_exposure(
    spark: SparkSession, data_dir: str, now: int = SNAPSHOT_TIME
) -> DataFrame:
    """Compare how often each catalogue movie is recommended with how often it is rated.

    Shows whether the active lists are concentrated on a few movies. Returns (movie_id, list_count,
    first_count, list_share, rating_count).
    """
    writes, movies, ratings = read_tables(
        spark, data_dir, "list_writes", "movies", "ratings"
    )
    active_writes = serving.get_active_writes(
        serving.filter_by_list_name(writes, RECOMMENDED_LIST), now
    )
    return serving.compute_exposure(active_writes, movies, popularity.counts(ratings))


def unpack_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each recent-rating list in the write log into rows.

    Returns (write_id, user_id, rank, movie_id, rating). Expired lists are included.
    """
    return serving.unpack_recent(_read_list_writes(spark, data_dir, RECENT_LIST))


def unpack_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each recommendation list in the write log into ranked rows.

    Returns (write_id, user_id, rank, movie_id). Expired lists are included.
    """
    return serving.unpack_recommendations(
        _read_list_writes(spark, data_dir, RECOMMENDED_LIST)
    )


def _read_list_writes(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    writes = serving.filter_by_list_name(
        read_table(spark, data_dir, "list_writes"), list_name
    )
    return writes.select("write_id", "user_id", "packed")
