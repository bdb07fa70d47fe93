"""Incremental statistics over a stream of (user_id, movie_id, rating, rated_at).

No watermarks are used: late ratings are counted by event time, however late they arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import DataStreamWriter

from reelwise.defaults import NUM_TOP_MOVIES, NUM_RECENT_RATINGS
from reelwise.functions.numbers import is_finite
from reelwise.operators import genres, heavy_hitters, popularity
from reelwise.operators.ratings import get_latest_ratings
from reelwise.operators.stored import with_stored
from reelwise.sources.store import TableStore
from reelwise.streaming.batches import Batch, for_each_batch

MONTHLY_COUNTS = "live_monthly_counts"
MOVIE_MEANS = "live_movie_means"
GENRE_CHARTS = "live_genre_charts"
RECENT_RATINGS = "live_recent_ratings"
POPULARITY_SUMMARY = "live_popularity_summary"


def maintain_monthly_counts(ratings: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert each batch's updated counts per month and movie into ``MONTHLY_COUNTS``."""

    def process_batch(batch: Batch) -> None:
        batch.upsert(MONTHLY_COUNTS, batch.rows, ["year_month", "movie_id"])

    return for_each_batch(
        popularity.monthly_counts(ratings), store, "monthly_counts", process_batch
    )


def maintain_genre_charts(
    ratings: DataFrame,
    movie_genres: DataFrame,
    store: TableStore,
    k: int = NUM_TOP_MOVIES,
) -> DataStreamWriter:
    """Upsert updated means into ``MOVIE_MEANS`` and overwrite ``GENRE_CHARTS`` after each batch.

    Charts are recomputed from all means, because a movie whose mean drops can be overtaken by one
    that was not updated.
    """

    def process_batch(batch: Batch) -> None:
        batch.upsert(MOVIE_MEANS, batch.rows, ["movie_id"])
        batch.replace(
            GENRE_CHARTS, genres.best_rated(store.read(MOVIE_MEANS), movie_genres, k)
        )

    movie_means = popularity.counts_and_averages(ratings.filter(is_finite("rating")))
    return for_each_batch(movie_means, store, "genre_charts", process_batch)


def maintain_recent_ratings(
    ratings: DataFrame, store: TableStore, k: int = NUM_RECENT_RATINGS
) -> DataStreamWriter:
    """Maintain each user's ``k`` latest ratings in ``RECENT_RATINGS``, the job's only state.

    Each batch is limited to ``k`` rows per user before the shuffle. A per-user stateful function
    would instead receive all rows for a hot key in a single task.
    """

    def process_batch(batch: Batch) -> None:
        combined_ratings = with_stored(batch.rows, store, RECENT_RATINGS, ["user_id"])
        batch.upsert(
            RECENT_RATINGS, get_latest_ratings(combined_ratings, k), ["user_id"]
        )

    return for_each_batch(
        ratings,
        store,
        "recent_ratings",
        process_batch,
        lambda df: get_latest_ratings(df, k),
    )


def maintain_popularity_summary(
    ratings: DataFrame, store: TableStore, capacity: int = heavy_hitters.CAPACITY
) -> DataStreamWriter:
    """Maintain ``POPULARITY_SUMMARY``: one row of ``total_rows`` and up to ``capacity`` counters."""

    def process_batch(batch: Batch) -> None:
        counts = batch.rows.toDF("movie_id", "count_estimate")
        totals = counts.select(col("count_estimate").alias("total_rows"))
        if store.exists(POPULARITY_SUMMARY):
            previous_summary = store.read(POPULARITY_SUMMARY)
            counts = counts.unionByName(previous_summary.select(inline("counters")))
            totals = totals.unionByName(previous_summary.select("total_rows"))
        summary = heavy_hitters.merge_counts(counts, capacity)
        total_rows = totals.select(F.sum("total_rows")).scalar()
        batch.replace(POPULARITY_SUMMARY, summary.withColumn("total_rows", total_rows))

    return for_each_batch(
        ratings, store, "popularity_summary", process_batch, popularity.counts
    )
