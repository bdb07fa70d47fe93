"""Skew-tolerant ranking within groups that avoids sending a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from reelwise.operators.skew import detect_hot_keys, has_tiny_input
from reelwise.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle (for ``k`` up to 1,000 by default), so each
    task shuffles at most ``k`` rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def sort_with_salt(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort with the source partition id as a salt, so long runs of ties are spread across tasks."""
    return (
        df.withColumn("_from", spark_partition_id())
        .orderBy(*order_by, "_from")
        .drop("_from")
    )


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    condition: Column | None = None,
) -> DataFrame:
    """Add a per-group running count of rows matching ``condition``, including the current row.

    Without ``condition`` this is a row number. ``order_by`` must be a total order within a group.
    Large groups are range-partitioned; each partition is counted independently and then offset by
    the total of the preceding partitions.
    """
    predicate = lit(True) if condition is None else condition

    def count_within(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return count_if(predicate).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    if keys and (has_tiny_input(df) or not detect_hot_keys(df, keys)):
        return df.withColumn(output_col, count_within(*keys))

    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_range": spark_partition_id(),
                "_group": struct(*keys) if keys else lit(0),
            }
        )
    )
    offset_window = Window.partitionBy("_group").orderBy("_range")
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(count_if(predicate).alias("_size"))
        .withColumn("_offset", F.sum("_size").over(offset_window) - col("_size"))
        .filter(col("_offset") > 0)
    )
    total = count_within("_group", "_range") + coalesce("_offset", lit(0))
    return partitioned.join(broadcast(offsets), ["_group", "_range"], "left").select(
        *df.columns, total.alias(output_col)
    )
