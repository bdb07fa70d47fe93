"""Rating counts, average ratings and popularity rankings for movies.

Ratings are aggregated per movie before any join, so hot movies do not cause join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from reelwise.defaults import NUM_TOP_MOVIES, DAY, HOUR
from reelwise.functions.calendar import year_month
from reelwise.functions.numbers import finite_or_null
from reelwise.operators.ranking import top_k
from reelwise.operators.skew import materialize_if_large
from reelwise.session import tasks_for


def popularity_order() -> list[Column]:
    """Return the sort order shared by all popularity rankings."""
    return [desc("rating_count"), asc("movie_id")]


def rating_totals() -> list[Column]:
    """Return additive aggregates: the row count, and the count and sum of finite ratings."""
    return [
        count("*").alias("rating_count"),
        count(finite_or_null("rating")).alias("finite_count"),
        F.sum(finite_or_null("rating")).alias("rating_sum"),
    ]


def with_month(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add a ``year_month`` column derived from ``rated_at``."""
    return ratings.withColumn("year_month", year_month(col("rated_at"), time_zone))


def counts(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count`` per movie. Rows with a null movie_id form a group with count 0."""
    return ratings.groupBy("movie_id").agg(count("movie_id").alias("rating_count"))


def get_most_rated(ratings: DataFrame, k: int) -> DataFrame:
    """Return (rank, movie_id) for the ``k`` movies with the most ratings."""
    top_movies = counts(ratings).dropna().orderBy(*popularity_order()).limit(k)
    sorted_movies = sort_array(collect_list(struct(-col("rating_count"), "movie_id")))
    ranking = top_movies.agg(sorted_movies.movie_id.alias("movies"))
    exploded = ranking.select(posexplode("movies").alias("rank", "movie_id"))
    return exploded.withColumn("rank", col("rank") + 1)


def monthly_counts(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Compute ``rating_count`` per month and movie, for batch or streaming input."""
    grouped = with_month(ratings, time_zone).groupBy("year_month", "movie_id")
    return grouped.agg(count("movie_id").alias("rating_count"))


def average_ratings(ratings: DataFrame) -> DataFrame:
    """Compute ``avg_rating`` per movie as the unweighted mean of its finite ratings."""
    return counts_and_averages(ratings).drop("rating_count")


def counts_and_averages(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``rating_count`` (all rows) and ``avg_rating`` per movie, in batch or streaming."""
    return ratings.groupBy(*extra_keys, "movie_id").agg(
        count("*").alias("rating_count"),
        avg(finite_or_null("rating")).alias("avg_rating"),
    )


def rank_monthly_movies(
    ratings: DataFrame, movies: DataFrame, k: int = NUM_TOP_MOVIES
) -> DataFrame:
    """Return each month's ``k`` most-rated catalogue movies, with title and monthly average."""
    monthly_stats = counts_and_averages(with_month(ratings), "year_month").dropna(
        subset="year_month"
    )
    with_titles = monthly_stats.join(movies.select("movie_id", "title"), "movie_id")
    return top_k(with_titles, ["year_month"], popularity_order(), k).select(
        "year_month", "rank", "movie_id", "title", "rating_count", "avg_rating"
    )


def rank_trending_movies(
    hourly_counts: DataFrame, changed_hours: DataFrame, k: int = NUM_TOP_MOVIES
) -> DataFrame:
    """Return the ``k`` most-rated movies per 24-hour sliding window overlapping ``changed_hours``.

    ``hourly_counts`` is (hour_start, movie_id, rating_count); ``changed_hours`` has hour_start.
    Rows in the affected windows are repartitioned by movie before being exploded into windows, so
    the sum and partial top-k need no further shuffle. Timestamps have at most ten digits, so there
    are under three million distinct hours. Any set of them is small enough to broadcast, and even
    a hot movie has only one row per hour.
    """
    hour = col("hour_start")
    window_end = col("window_end")
    step = lit(HOUR)
    windows_for_hour = explode(sequence(hour + HOUR, hour + DAY, step)).alias(
        "window_end"
    )
    hours_in_window = explode(
        sequence(window_end - DAY, window_end - HOUR, step)
    ).alias("hour_start")
    affected_windows = (
        changed_hours.select(hour).distinct().select(windows_for_hour).distinct()
    )
    required_hours = affected_windows.select(hours_in_window).distinct()
    pruned_counts = materialize_if_large(
        hourly_counts.join(broadcast(required_hours), "hour_start", "left_semi")
    )
    # Spark would size partitions by the shuffled rows, not by the much larger exploded row count.
    num_partitions = tasks_for(
        hourly_counts.sparkSession, pruned_counts.count() * (DAY // HOUR)
    )
    totals = (
        pruned_counts.repartition(num_partitions, "movie_id")
        .select(windows_for_hour, "movie_id", "rating_count")
        .join(broadcast(affected_windows), "window_end", "left_semi")
        .groupBy("window_end", "movie_id")
        .agg(F.sum("rating_count").alias("rating_count"))
    )
    ranked = top_k(totals, ["window_end"], popularity_order(), k)
    return ranked.select("window_end", "rank", "movie_id", "rating_count")
