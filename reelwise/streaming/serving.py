"""Streaming jobs for the serving layer: apply list writes to the store and answer requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from reelwise.defaults import HOUR
from reelwise.operators import list_store, serving
from reelwise.operators.list_store import LISTS
from reelwise.sources.store import TableStore
from reelwise.streaming.batches import Batch, for_each_batch

REPLY_LOG = "live_replies"


def maintain_lists(
    writes: DataFrame, store: TableStore, purge_every: int = HOUR
) -> DataStreamWriter:
    """Upsert a stream of list writes into the list store.

    The high watermark is the maximum ``written_at`` seen so far. ``read_current_lists`` excludes
    expired lists immediately, but they are only purged once the watermark has advanced by
    ``purge_every`` seconds, so that a small batch does not have to rewrite the table.
    """

    def process_batch(batch: Batch) -> None:
        if not batch.is_applied(LISTS):
            timestamps = [
                batch.rows.agg(F.max("written_at")).first()[0],
                _get_high_watermark(store),
            ]
            watermark = max((ts for ts in timestamps if ts is not None), default=None)
            unexpired_lists = batch.rows.filter(col("expires_at") > lit(watermark))
            list_store.upsert(store, unexpired_lists, batch.marks(clock=watermark))
        watermark = _get_high_watermark(store)
        purged_at = store.version(LISTS).marks.get("purged_at")
        if watermark is not None and (
            purged_at is None or watermark - purged_at >= purge_every
        ):
            list_store.purge(store, watermark, {"purged_at": watermark})

    return for_each_batch(writes, store, "list_writes", process_batch, serving.latest)


def read_current_lists(store: TableStore) -> DataFrame:
    """Return the lists that are unexpired as of the high watermark set by ``maintain_lists``."""
    return list_store.unexpired(store, _get_high_watermark(store) or 0)


def answer_requests(
    requests: DataFrame, writes: DataFrame, movies: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Answer each request exactly once and append the served items to ``REPLY_LOG``."""

    def process_batch(batch: Batch) -> None:
        relevant_writes = serving.prune_writes_by_time(
            writes, batch.rows, "requested_at"
        )
        batch.append(
            REPLY_LOG,
            serving.explode_replies(
                serving.build_replies(batch.rows, relevant_writes, movies)
            ),
        )

    return for_each_batch(requests, store, "requests", process_batch)


def _get_high_watermark(store: TableStore) -> int | None:
    return store.version(LISTS).marks.get("clock")
