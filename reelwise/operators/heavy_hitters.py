"""Track the most-rated movies in an unbounded stream using a fixed number of counters.

Implements the mergeable Misra-Gries summary (Agarwal et al., 2012). With ``capacity`` counters,
it never overestimates a count and underestimates by at most ``rows / (capacity + 1)``,
regardless of row order or batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    struct,
    transform,
    when,
)

CAPACITY = 2_000


def merge_counts(counts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Merge existing and new (movie_id, count_estimate) rows into a single-row summary.

    ``counters`` holds the top ``capacity`` totals, each decremented by the largest evicted total.
    """
    top_counts = (
        counts.groupBy("movie_id")
        .agg(F.sum("count_estimate").alias("count_estimate"))
        .orderBy(desc("count_estimate"), "movie_id")
        .limit(capacity + 1)
    )
    decrement = when(count("*") > capacity, F.min("count_estimate")).otherwise(0)
    summary = top_counts.agg(
        collect_list(struct("*")).alias("sums"), decrement.alias("overflow")
    )
    decremented = transform(
        "sums",
        lambda row: row.withField(
            "count_estimate", row.count_estimate - col("overflow")
        ),
    )
    return summary.select(
        F.filter(decremented, lambda row: row.count_estimate > 0).alias("counters")
    )


def report_heavy_hitters(
    summary: DataFrame, min_support: float, capacity: int = CAPACITY
) -> DataFrame:
    """Return movies whose count may reach ``min_support * total_rows``, with no false negatives."""
    threshold = col("total_rows") * (min_support - 1 / (capacity + 1))
    counters = summary.select(inline("counters"), "total_rows")
    return counters.filter(col("count_estimate") >= threshold)
