"""Persisted per-movie rating totals, updated incrementally from full or partial days of events.

Each row also records every day's contribution. A single upsert updates both, so reprocessing a
day is idempotent and adds only its delta, even after an interrupted run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    struct,
    zeroifnull,
)

from reelwise.defaults import DAY
from reelwise.functions.calendar import period_start
from reelwise.operators.popularity import rating_totals
from reelwise.operators.stored import stored_for
from reelwise.sources.scratch import materialize
from reelwise.sources.store import TableStore

_KEY = ["movie_id"]
_DAILY_TOTALS_TYPE = "map<bigint, struct<events: bigint, stars: double>>"


def start(store: TableStore, table_name: str, ratings: DataFrame) -> None:
    """Write the initial (movie_id, rating_count, finite_count, rating_sum, added_count, days) table."""
    totals = (
        ratings.filter(isnotnull("movie_id")).groupBy("movie_id").agg(*rating_totals())
    )
    initial_state = {
        "added_count": lit(0).cast("bigint"),
        "days": create_map().cast(_DAILY_TOTALS_TYPE),
    }
    store.replace(table_name, totals.withColumns(initial_state), keys=_KEY)


def upsert_daily_totals(
    store: TableStore, table_name: str, valid_events: DataFrame
) -> None:
    """Upsert totals for each UTC day of ``received_at`` that has new events.

    ``valid_events`` must contain all deduplicated events received so far for each day. If log
    truncation has reduced a day's event count, its previously applied totals are kept.
    """
    day = period_start(col("received_at"), DAY).alias("day")
    daily_agg = struct(
        count("*").alias("events"), F.sum("rating").alias("stars")
    ).alias("offer")
    incoming = materialize(valid_events.groupBy("movie_id", day).agg(daily_agg))
    existing = stored_for(incoming, store, table_name, _KEY)
    applied = existing.select("movie_id", explode("days").alias("day", "applied"))
    updates = materialize(
        incoming.join(applied, ["movie_id", "day"], "left")
        .filter(col("offer.events") > zeroifnull("applied.events"))
        .sortWithinPartitions("day")
    )
    for (batch_day,) in (
        updates.select("day").distinct().orderBy("day").toLocalIterator()
    ):
        batch = updates.filter(col("day") == batch_day)
        store.upsert(
            table_name,
            _merge_totals(batch, stored_for(batch, store, table_name, _KEY)),
            _KEY,
        )


def _merge_totals(batch: DataFrame, existing: DataFrame) -> DataFrame:
    count_delta, sum_delta = (
        col("offer")[metric] - zeroifnull(col("applied")[metric])
        for metric in ("events", "stars")
    )
    deltas = dict(
        rating_count=count_delta,
        finite_count=count_delta,
        rating_sum=sum_delta,
        added_count=count_delta,
    )
    other_days = map_filter("days", lambda day, _: day != col("day"))
    day_entry = create_map("day", "offer")
    return batch.join(existing, _KEY, "left").select(
        "movie_id",
        *(
            (zeroifnull(col_name) + delta).alias(col_name)
            for col_name, delta in deltas.items()
        ),
        coalesce(map_concat(other_days, day_entry), day_entry).alias("days"),
    )
