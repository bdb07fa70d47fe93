"""Ingestion and monitoring of a stream of raw rating events. Events are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide
from pyspark.sql.streaming import DataStreamWriter

from reelwise.defaults import NUM_TOP_MOVIES, HOUR
from reelwise.functions.calendar import period_start
from reelwise.operators import popularity
from reelwise.operators.evaluation import error
from reelwise.operators.events import accepted, rejected
from reelwise.operators.factors import FactorModel
from reelwise.operators.stored import plus_stored
from reelwise.sources.store import TableStore
from reelwise.streaming.batches import Batch, first_deliveries, for_each_batch

ACCEPTED = "live_ratings"
QUARANTINE = "live_quarantine"
HOURLY_COUNTS = "live_hourly_counts"
TRENDING_CHARTS = "live_trending_charts"
HOURLY_ERRORS = "live_hourly_errors"


def ingest(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append parsed valid events to ``ACCEPTED`` and raw invalid events to ``QUARANTINE``."""

    def process_batch(batch: Batch) -> None:
        batch.append(
            ACCEPTED, popularity.with_month(accepted(batch.rows)).drop("received_at")
        )
        batch.append(QUARANTINE, rejected(batch.rows))

    return for_each_batch(first_deliveries(events), store, "ingest", process_batch)


def maintain_trending_charts(
    events: DataFrame, store: TableStore, k: int = NUM_TOP_MOVIES
) -> DataStreamWriter:
    """Maintain ``TRENDING_CHARTS``: per hour, the ``k`` most-rated movies of the prior 24 hours.

    The state holds one count per hour and movie, 1/24 of what sliding windows would need. Only
    the charts affected by a batch are recomputed.
    """

    def process_batch(batch: Batch) -> None:
        batch.upsert(HOURLY_COUNTS, batch.rows, ["hour_start", "movie_id"])
        charts = popularity.rank_trending_movies(
            store.read(HOURLY_COUNTS), batch.rows, k
        )
        batch.upsert(TRENDING_CHARTS, charts, ["window_end"])

    grouped = _get_valid_events_with_hour(events).groupBy("hour_start", "movie_id")
    return for_each_batch(
        grouped.agg(count("*").alias("rating_count")), store, "trending", process_batch
    )


def maintain_hourly_errors(
    events: DataFrame, model: FactorModel, store: TableStore
) -> DataStreamWriter:
    """Accumulate hourly event counts, prediction counts and squared errors in ``HOURLY_ERRORS``."""
    keys = ["hour_start"]

    def process_batch(batch: Batch) -> None:
        predictions_by_hour = model.predict_all(batch.rows).groupBy(*keys)
        batch_totals = predictions_by_hour.agg(
            count("*").alias("event_count"),
            count("predicted").alias("scored_count"),
            F.sum(error() * error()).alias("squares"),
        )
        batch.upsert(
            HOURLY_ERRORS, plus_stored(batch_totals, store, HOURLY_ERRORS, keys), keys
        )

    return for_each_batch(
        _get_valid_events_with_hour(events), store, "hourly_errors", process_batch
    )


def compute_hourly_rmse(store: TableStore) -> DataFrame:
    """Return ``HOURLY_ERRORS`` with the sum of squared errors replaced by an ``rmse`` column."""
    rmse = sqrt(try_divide("squares", "scored_count"))
    return store.read(HOURLY_ERRORS).withColumn("rmse", rmse).drop("squares")


def _get_valid_events_with_hour(events: DataFrame) -> DataFrame:
    valid_events = first_deliveries(accepted(events))
    return valid_events.withColumn("hour_start", period_start(col("rated_at"), HOUR))
