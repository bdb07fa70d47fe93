"""Streaming jobs that process a whole input table and return the output table they maintain.

When rerun on the same store, a job resumes from its checkpoint and processes only new input rows.
The three event-scoring jobs are alternatives that write to the same tables, so each needs a
separate store.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwise.defaults import DAY, RECENT_LIST
from reelwise.operators import heavy_hitters
from reelwise.operators.serving import LIST_KEY, filter_by_list_name
from reelwise.plans.prediction import load_input_model
from reelwise.plans.statistics import genre_membership
from reelwise.sources.scratch import materialize
from reelwise.sources.store import TableStore
from reelwise.sources.tables import read_tables
from reelwise.streaming import events, scoring, serving, statistics
from reelwise.streaming.feeds import Backfill, drain, read_stream, running

__all__ = [
    "genre_top_k_stream",
    "ingest_rating_events_stream",
    "monthly_rating_counts_stream",
    "online_recommend_live_state",
    "online_recommend_stream",
    "popular_movies_approx",
    "prediction_error_stream",
    "recent_ratings_stream",
    "retrain_while_serving",
    "serve_requests_stream",
    "serving_store_stream",
    "trending_movies_stream",
]


def recent_ratings_stream(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Maintain each user's five most recent ratings from the ratings stream.

    The final table matches ``recent_ratings`` regardless of arrival order.
    """
    store = store or TableStore.temporary(spark)
    drain(
        statistics.maintain_recent_ratings(
            read_stream(store, data_dir, "ratings"), store
        )
    )
    return store.read(statistics.RECENT_RATINGS)


def monthly_rating_counts_stream(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Maintain monthly rating counts from the ratings stream, including late data.

    The final table matches ``monthly_rating_counts``.
    """
    store = store or TableStore.temporary(spark)
    drain(
        statistics.maintain_monthly_counts(
            read_stream(store, data_dir, "ratings"), store
        )
    )
    return store.read(statistics.MONTHLY_COUNTS)


def genre_top_k_stream(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Maintain each movie's rating count and mean, and the top ten movies per genre.

    Returns (genre, rank, movie_id, rating_count, avg_rating), counting finite ratings only.
    """
    store = store or TableStore.temporary(spark)
    members = materialize(genre_membership(spark, data_dir))
    drain(
        statistics.maintain_genre_charts(
            read_stream(store, data_dir, "ratings"), members, store
        )
    )
    return store.read(statistics.GENRE_CHARTS)


def popular_movies_approx(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    share: float = 0.005,
) -> DataFrame:
    """Track movies with at least a given share of all ratings, using fixed-size state.

    Returns (movie_id, count_estimate, total_rows). Estimates undercount by at most 0.05% of all
    rows, so a movie just below the threshold may also be reported.
    """
    store = store or TableStore.temporary(spark)
    drain(
        statistics.maintain_popularity_summary(
            read_stream(store, data_dir, "ratings"), store
        )
    )
    return heavy_hitters.report_heavy_hitters(
        store.read(statistics.POPULARITY_SUMMARY), share
    )


def ingest_rating_events_stream(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Validate an event stream, append valid events exactly once and quarantine the rest.

    Returns (event_id, user_id, movie_id, rating, rated_at, year_month).
    """
    store = store or TableStore.temporary(spark)
    drain(events.ingest(read_stream(store, data_dir, "rating_events"), store))
    return store.read(events.ACCEPTED)


def trending_movies_stream(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Maintain the ten most-rated movies over a 24-hour window that slides hourly.

    Valid events are counted by client event time, however late they arrive. Returns (window_end,
    rank, movie_id, rating_count).
    """
    store = store or TableStore.temporary(spark)
    drain(
        events.maintain_trending_charts(
            read_stream(store, data_dir, "rating_events"), store
        )
    )
    return store.read(events.TRENDING_CHARTS)


def prediction_error_stream(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Monitor the stored model's hourly RMSE and coverage on live ratings.

    Returns (hour_start, event_count, scored_count, rmse) for valid events, by client event time.
    """
    store = store or TableStore.temporary(spark)
    stream = read_stream(store, data_dir, "rating_events")
    drain(
        events.maintain_hourly_errors(stream, load_input_model(spark, data_dir), store)
    )
    return events.compute_hourly_rmse(store)


def serve_requests_stream(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Serve a stream of requests from the list write log, and log each response.

    Returns (request_id, user_id, rank, movie_id, title); rank 0 marks an empty response.
    """
    store = store or TableStore.temporary(spark)
    writes, movies = read_tables(spark, data_dir, "list_writes", "movies")
    requests = read_stream(store, data_dir, "user_requests")
    drain(serving.answer_requests(requests, writes, movies, store))
    return store.read(serving.REPLY_LOG)


def serving_store_stream(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Upsert a stream of list writes into the list store with a 24-hour TTL.

    Returns (list_name, user_id, packed, expires_at) for lists unexpired as of the latest write.
    """
    store = store or TableStore.temporary(spark)
    # A backlog arrives in a few large batches, so purging expired rows every batch is affordable.
    drain(
        serving.maintain_lists(
            read_stream(store, data_dir, "list_writes"), store, purge_every=1
        )
    )
    return serving.read_current_lists(store).select(*LIST_KEY, "packed", "expires_at")


def online_recommend_stream(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Rank unseen similar movies for each streamed event using rating history, and log the results.

    Returns (event_id, user_id, film_id, score, rank). Duplicate events are scored once.
    """
    store = _prepare_scoring_store(spark, data_dir, store)
    drain(scoring.score_events(read_stream(store, data_dir, "rating_events"), store))
    return store.read(scoring.RANKINGS).drop("similarity_version")


def online_recommend_live_state(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Score valid events in one stream while another maintains the expiring recent-rating lists.

    Each event is scored against the latest unexpired list from before the second it arrived. That
    list comes from the user's earlier events, or otherwise from the write log. Returns (event_id,
    user_id, film_id, score, rank).
    """
    store = _prepare_scoring_store(spark, data_dir, store)
    event_log, writes = read_tables(spark, data_dir, "rating_events", "list_writes")
    if not store.exists(scoring.LIST_LOG):
        store.replace(scoring.LIST_LOG, filter_by_list_name(writes, RECENT_LIST))
    backfill = Backfill(event_log, "received_at", store)
    with (
        running(scoring.write_recent_lists(backfill.stream, store)) as list_query,
        running(
            scoring.score_events_by_lists(backfill.stream, store, list_query)
        ) as scoring_query,
    ):
        backfill.deliver_to(list_query, scoring_query)
    return store.read(scoring.LIST_RANKINGS)


def retrain_while_serving(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Retrain daily on history and events while scoring continues on the latest similarity table.

    The event log is replayed one UTC day at a time, with a full retrain after each day. Returns
    (event_id, user_id, film_id, score, rank, similarity_version); the input table is version 1.

    A caller-provided ``store`` may have other readers, so superseded tables are kept for its
    retention period. With a temporary store, they are deleted at the end of each day.
    """
    is_temporary_store = store is None
    store = _prepare_scoring_store(spark, data_dir, store)
    cleanup = store.remove_superseded if is_temporary_store else lambda: None
    event_log, ratings = read_tables(spark, data_dir, "rating_events", "ratings")
    backfill = Backfill(event_log, "received_at", store, seconds=DAY)
    with (
        running(scoring.score_events(backfill.stream, store)) as scoring_query,
        running(scoring.retrain(backfill.stream, ratings, store)) as training_query,
    ):
        backfill.deliver_to(scoring_query, training_query, when_idle=cleanup)
    return store.read(scoring.RANKINGS)


def _prepare_scoring_store(
    spark: SparkSession, data_dir: str, store: TableStore | None
) -> TableStore:
    store = store or TableStore.temporary(spark)
    scoring.prepare(store, *read_tables(spark, data_dir, "ratings", "movie_neighbours"))
    return store
