"""Jobs that compute rating and catalogue statistics: popularity, genres and profiles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, try_divide

from reelwise.functions import calendar, lists
from reelwise.operators import catalogue, events, genres, popularity, running_totals
from reelwise.operators.ratings import get_latest_ratings, get_rated_pairs
from reelwise.sources.named_tables import NamedTables, create_scratch_namespace
from reelwise.sources.store import TableStore
from reelwise.sources.tables import read_table, read_tables, create_small_table

__all__ = [
    "average_rating",
    "find_movies",
    "genre_membership",
    "genre_monthly_trends",
    "genre_top_k",
    "genre_top_k_nested",
    "incremental_movie_stats",
    "monthly_audience_approx",
    "monthly_rating_counts",
    "monthly_top_movies",
    "movie_profiles",
    "movies_with_average",
    "named_table_statistics",
    "rating_counts",
    "recent_ratings",
    "seen_movies",
    "split_genres",
    "user_genre_profile",
    "year_month",
]

RATING_COUNTS = "rating_counts"
MONTHLY_COUNTS = "monthly_rating_counts"
AVERAGE_RATINGS = "average_ratings"
GENRE_CHARTS = "genre_charts"
MOVIE_TOTALS = "movie_totals"

_NAMED_STATISTICS_SCHEMA = (
    "table_name string, genre string, year_month int, movie_id bigint, rank int, "
    "rating_count bigint, avg_rating double"
)


def store_rating_counts(ratings: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the all-time popularity table, sorted by descending rating count."""
    ranking = popularity.counts(ratings).orderBy(*popularity.popularity_order())
    return store.replace(RATING_COUNTS, ranking)


def store_monthly_counts(ratings: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the monthly popularity table, sorted by month, then count, both descending."""
    sort_order = [desc("year_month"), *popularity.popularity_order()]
    return store.replace(
        MONTHLY_COUNTS, popularity.monthly_counts(ratings).orderBy(*sort_order)
    )


def store_genre_charts(
    ratings: DataFrame, movie_genres: DataFrame, store: TableStore
) -> DataFrame:
    """Overwrite the average ratings table and the per-genre rankings derived from it."""
    averages = store.replace(AVERAGE_RATINGS, popularity.average_ratings(ratings))
    return store.replace(GENRE_CHARTS, genres.best_rated(averages, movie_genres))


def rating_counts(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Rank movies by rating count and store the result.

    Returns (movie_id, rating_count). Rows are counted regardless of user, rating or timestamp; rows
    without a movie id are grouped under a null id with a count of 0.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return store_rating_counts(ratings, store or TableStore.temporary(spark))


def monthly_rating_counts(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Rank movies by rating count within each UTC month and store the result.

    Returns (year_month, movie_id, rating_count) over all history. Null or out-of-range timestamps,
    such as epoch milliseconds, are grouped under a null month.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return store_monthly_counts(ratings, store or TableStore.temporary(spark))


def average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's unweighted mean rating.

    Returns (movie_id, avg_rating). Null, NaN and infinite ratings are skipped. There is no minimum
    rating count, and ratings are not deduplicated.
    """
    return popularity.average_ratings(read_table(spark, data_dir, "ratings"))


def movies_with_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join catalogue movies to their mean rating, dropping unrated movies.

    Returns (movie_id, title, genres, avg_rating).
    """
    return read_table(spark, data_dir, "movies").join(
        average_rating(spark, data_dir), "movie_id"
    )


def genre_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalogue movie to the genre labels contained in its genres string.

    Returns (genre, movie_id). All other jobs use this definition of genre membership.
    """
    return genres.membership(*read_tables(spark, data_dir, "movies", "genre_labels"))


def genre_top_k(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Store each movie's average rating and the ten highest-rated movies per genre.

    Returns (genre, rank, movie_id, avg_rating). Only catalogue movies are ranked, with no minimum
    rating count, and a movie may appear in several genres.
    """
    ratings = read_table(spark, data_dir, "ratings")
    movie_genres = genre_membership(spark, data_dir)
    return store_genre_charts(
        ratings, movie_genres, store or TableStore.temporary(spark)
    )


def genre_top_k_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each genre's ten highest-rated movies into one record, in rank order.

    Returns the ``genre_top_k`` rankings nested for display: (genre, top_movies), where top_movies
    is an array of (movie_id, avg_rating).
    """
    rankings = genres.best_rated(
        average_rating(spark, data_dir), genre_membership(spark, data_dir)
    )
    return genres.nest_charts(rankings)


def genre_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per genre and month.

    Returns (genre, year_month, rating_count, avg_rating, previous_count). ``previous_count`` refers
    to the preceding calendar month, so it is 0 after a gap.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return genres.monthly_trends(ratings, genre_membership(spark, data_dir))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's ratings by genre.

    Returns (user_id, genre, rating_count, liked_count, avg_rating). A rating contributes to every
    genre of its movie, and counts as a like if above 3.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return genres.user_profiles(ratings, genre_membership(spark, data_dir))


def monthly_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's distinct user count, per month and (as month 0) over all time.

    Returns (genre, year_month, rating_count, user_estimate). The rating count is exact, and the
    user estimate is typically within 1%.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return genres.audience(ratings, genre_membership(spark, data_dir))


def monthly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most-rated movies of each month, with titles.

    Returns (year_month, rank, movie_id, title, rating_count, avg_rating). Ratings without a valid
    timestamp and movies missing from the catalogue are excluded.
    """
    return popularity.rank_monthly_movies(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per movie with its title, rating count, mean rating and top tags.

    Returns (movie_id, title, rating_count, avg_rating, top_tags) for the whole catalogue. Tags are
    ranked by distinct user count, so duplicates from the same user do not affect the ranking.
    """
    return catalogue.profiles(
        *read_tables(spark, data_dir, "movies", "ratings", "movie_tags")
    )


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie's genres string into an array.

    Returns (movie_id, genre_list). Order, case and spaces are preserved; the array is never null.
    """
    genre_list = lists.split_genres(col("genres")).alias("genre_list")
    return read_table(spark, data_dir, "movies").select("movie_id", genre_list)


def year_month(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Count ratings by UTC month and local month in ``zone``, to show how often the two differ.

    Returns (utc_month, local_month, row_count), with months encoded as ``year * 100 + month``.
    """
    rated_at = col("rated_at")
    ratings_by_month = read_table(spark, data_dir, "ratings").groupBy(
        calendar.year_month(rated_at).alias("utc_month"),
        calendar.year_month(rated_at, zone).alias("local_month"),
    )
    return ratings_by_month.agg(count("*").alias("row_count"))


def find_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the title and genres of every movie referenced by a rating event.

    Returns (movie_id, title, genres) once per movie. Ids missing from the catalogue are dropped.
    """
    return catalogue.find(*read_tables(spark, data_dir, "movies", "rating_events"))


def seen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that each requesting user has already rated.

    Returns all distinct (user_id, movie_id). A movie counts as seen even if its rating is null.
    """
    return get_rated_pairs(*read_tables(spark, data_dir, "ratings", "user_requests"))


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each user's five latest ratings.

    Returns (user_id, rank, movie_id, rating, rated_at), the rating history used for online scoring.
    Ratings are not deduplicated, so a movie rated twice can appear twice.
    """
    return get_latest_ratings(read_table(spark, data_dir, "ratings"))


def incremental_movie_stats(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Incrementally update each movie's rating count and mean from events, one UTC day at a time.

    Historical ratings are read only to bootstrap the table. Reprocessing a day adds only its new
    events, so the job is safe to run at any time of day and to rerun after an interruption. Returns
    (movie_id, rating_count, added_count, avg_rating).
    """
    store = store or TableStore.temporary(spark)
    if not store.exists(MOVIE_TOTALS):
        running_totals.start(
            store, MOVIE_TOTALS, read_table(spark, data_dir, "ratings")
        )
    valid_events = events.valid_once(read_table(spark, data_dir, "rating_events"))
    running_totals.upsert_daily_totals(store, MOVIE_TOTALS, valid_events)
    avg_rating = try_divide("rating_sum", "finite_count").alias("avg_rating")
    return store.read(MOVIE_TOTALS).select(
        "movie_id", "rating_count", "added_count", avg_rating
    )


def refresh_named_statistics(tables: NamedTables) -> DataFrame:
    """Rebuild four statistics tables from ratings, movies and genre_labels in the same namespace.

    Returns the union of all four, read back by name and tagged with their ``table_name``.
    """
    ratings = tables.read("ratings")
    movie_genres = genres.membership(tables.read("movies"), tables.read("genre_labels"))
    monthly_counts = tables.replace(
        "monthly_rating_counts", popularity.monthly_counts(ratings)
    )
    total_counts = monthly_counts.groupBy("movie_id").agg(
        F.sum("rating_count").alias("rating_count")
    )
    tables.replace("rating_counts", total_counts)
    averages = tables.replace("average_rating", popularity.average_ratings(ratings))
    tables.replace("genre_top_k", genres.best_rated(averages, movie_genres))

    report = create_small_table(tables.spark, _NAMED_STATISTICS_SCHEMA, [])
    for name in (
        "rating_counts",
        "monthly_rating_counts",
        "average_rating",
        "genre_top_k",
    ):
        table_df = tables.read(name).withColumn("table_name", lit(name))
        report = report.unionByName(table_df, allowMissingColumns=True)
    return report


def named_table_statistics(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    table_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the popularity, average and genre statistics on tables in the session catalog.

    The inputs are first loaded into ``namespace``, which defaults to a temporary namespace whose
    files last for the application's lifetime. Returns (table_name, genre, year_month, movie_id,
    rank, rating_count, avg_rating), with nulls in the columns that a table lacks.
    """
    tables = NamedTables(
        spark, namespace or create_scratch_namespace(spark), table_format, options
    )
    for name in ("ratings", "movies", "genre_labels"):
        tables.replace(name, read_table(spark, data_dir, name))
    return refresh_named_statistics(tables)
