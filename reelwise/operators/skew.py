"""Joins for skewed data, where a hot key such as a shared guest account dominates a table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_get,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, MapType

from reelwise.functions.numbers import single_bit_mask
from reelwise.session import get_parallelism
from reelwise.sources.scratch import materialize

# Input counts as tiny up to this fraction of the broadcast threshold. A lookup is pruned when it
# is larger than the fact table by more than this ratio.
_TINY_INPUT_FRACTION = 0.1
_PRUNE_SIZE_RATIO = 10

# Hot key detection samples this fraction of the input, capped at this many bytes.
_SAMPLE_FRACTION = 0.02
_SAMPLE_BYTES = 2**27
_MIN_SAMPLED_ROWS = 8

# Each salt bucket holds a quarter of an average task's rows. Hot keys beyond the limit have under
# 0.1% of the rows each and are left to Spark's adaptive skew handling.
_SALT_BUCKETS_PER_TASK = 4
_MAX_HOT_KEYS = 1_000

# Bitmap words are 64 bits. Key input above the byte limit would saturate the bitmap.
_BITMAP_WORDS = 2**20
_MAX_BITMAP_INPUT_BYTES = 2**29

# Per-tile limits for a grid join: rows held from each lookup, array and map values in those rows,
# and fact rows streamed through the join.
_LOOKUP_ROWS_PER_TILE = 250_000
_LOOKUP_VALUES_PER_TILE = 12_500_000
_FACTS_PER_TILE = 10_000_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    return _estimate_size(df) <= _get_broadcast_threshold(df)


def has_tiny_input(df: DataFrame) -> bool:
    """Return whether the input to ``df`` is too small to justify hot key detection."""
    return (
        _estimate_input_size(df) <= _get_broadcast_threshold(df) * _TINY_INPUT_FRACTION
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is small enough to recompute cheaply."""
    return (
        df
        if _estimate_input_size(df) <= _get_broadcast_threshold(df)
        else materialize(df)
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    Counts are estimated from a sample. They affect only partitioning, never join results.
    """
    fraction = min(_SAMPLE_FRACTION, _SAMPLE_BYTES / max(_estimate_input_size(df), 1))
    counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(_hash_keys(df, keys).alias("fingerprint"))
        .rollup("fingerprint")
        .count()
        .filter(col("count") >= _MIN_SAMPLED_ROWS)
        .orderBy(desc("count"), asc_nulls_first("fingerprint"))
        .take(1 + _MAX_HOT_KEYS)
    )
    if not counts:
        return {}
    total, *frequent_keys = counts
    total_buckets = _SALT_BUCKETS_PER_TASK * get_parallelism(df.sparkSession)
    bucket_counts = {
        row["fingerprint"]: math.ceil(total_buckets * row["count"] / total["count"])
        for row in frequent_keys
    }
    return {key_hash: count for key_hash, count in bucket_counts.items() if count > 1}


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    many: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left, left_semi or left_anti equi-join, salting hot keys to reduce skew.

    A small ``lookup`` is broadcast, and one much larger than ``facts`` is pruned first. Rows with a
    hot key are then salted, and their matching rows are replicated to every salt bucket.

    ``like`` is a DataFrame that is cheap to scan and has all keys of ``facts`` with a similar
    distribution. Without it ``facts`` is materialized first, so that sampling does not compute it
    twice. ``many`` indicates that ``lookup`` may also have hot keys, and requires an inner join.
    Join key types must match, except that integers may differ in width. ``tasks`` overrides the
    session's partition count for a shuffled inner join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        many and how != "inner"
    ):
        raise ValueError(f"Cannot salt a {'many-to-many ' if many else ''}{how} join")
    keys = list(keys)
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), keys, how)
    if like is None:
        facts = like = facts if has_tiny_input(facts) else materialize(facts)
    if _estimate_input_size(lookup) > max(
        _get_broadcast_threshold(lookup), _PRUNE_SIZE_RATIO * _estimate_input_size(like)
    ):
        lookup = prune_by_keys(lookup, like, *keys)
    if has_tiny_input(like):
        return facts.join(lookup, keys, how)
    hot_fact_keys = detect_hot_keys(like, keys)
    hot_lookup_keys = detect_hot_keys(lookup, keys) if many else {}
    salt_columns = []
    if hot_fact_keys:
        facts, lookup = _salt_hot_keys(
            facts, lookup, keys, hot_fact_keys, "_fact_slice"
        )
        salt_columns.append("_fact_slice")
    if hot_lookup_keys:
        lookup, facts = _salt_hot_keys(
            lookup, facts, keys, hot_lookup_keys, "_lookup_slice"
        )
        salt_columns.append("_lookup_slice")
    if tasks:
        facts, lookup = (
            df.repartition(tasks, *keys, *salt_columns) for df in (facts, lookup)
        )
    if salt_columns and is_broadcastable(facts):
        # Broadcasting the facts would put all salt buckets of a key back in a single task.
        facts = facts.hint("merge")
    return facts.join(lookup, [*keys, *salt_columns], how).drop(*salt_columns)


def grid_join(
    facts: DataFrame,
    lookups: Mapping[str | tuple[str, ...], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``facts`` to two wide ``lookups``, each keyed by its join column(s).

    Sequential joins would shuffle a row of the first lookup with every fact. Instead, each join key
    is hashed into blocks, and each fact is shuffled once, without lookup columns, to the tile for
    its two blocks. Lookup rows are replicated to every tile of their block, and hot keys to several
    blocks. Falls back to sequential joins if the grid would shuffle more rows or a lookup is small.

    ``facts`` is scanned more than once, so it should be cheap to read.
    """
    lookups = {
        (key,) if isinstance(key, str) else key: df for key, df in lookups.items()
    }
    grid = _plan_grid(facts, *lookups.values())
    result = facts
    if grid is None:
        for keys in sorted(lookups, key=lambda keys: is_broadcastable(lookups[keys])):
            result = skew_join(result, lookups[keys], keys, how, like=facts)
        return result

    height, width = grid
    result = result.withColumn("_tile", lit(0))
    replicated_lookups = {}
    axes = (height, width, range(width)), (width, 1, range(0, height * width, width))
    for (keys, lookup), (num_blocks, stride, offsets) in zip(lookups.items(), axes):
        result, lookup = _assign_blocks(
            result, lookup, keys, num_blocks, detect_hot_keys(facts, keys)
        )
        result = result.withColumn("_tile", col("_tile") + col("_block") * stride).drop(
            "_block"
        )
        lookup = lookup.withColumn("_tile", explode(lit(list(offsets))))
        lookup = lookup.withColumn("_tile", col("_tile") + col("_block") * stride)
        replicated_lookups[keys] = lookup.drop("_block").repartitionById(
            height * width, "_tile"
        )
    result = result.repartitionById(height * width, "_tile")
    for keys, lookup in replicated_lookups.items():
        result = result.join(lookup.hint("shuffle_hash"), ["_tile", *keys], how)
    return result.drop("_tile")


def prune_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter out most rows whose keys are not in ``keys_df``, without shuffling ``df``.

    This lets a batch of events or requests skip most of a large table. Small key sets are broadcast
    directly, and larger ones as a fixed-size bitmap of their hashes. If the key set is too large or
    the table is tiny, pruning is not worthwhile and ``df`` is returned unchanged.
    """
    if has_tiny_input(df):
        return df
    keys_df = keys_df.select(*keys)
    if is_broadcastable(keys_df):
        return df.join(broadcast(keys_df), list(keys), "left_semi")
    if _estimate_size(keys_df) > _MAX_BITMAP_INPUT_BYTES:
        return df
    word, bit = _bitmap_position(keys_df, keys)
    bitmap = keys_df.groupBy(word.alias("_word")).agg(
        bit_or(single_bit_mask(bit)).alias("_bits")
    )
    word, bit = _bitmap_position(df, keys)
    is_bit_set = (word == col("_word")) & (bit_get("_bits", bit) == 1)
    return df.join(broadcast(bitmap), is_bit_set, "left_semi")


def _plan_grid(
    facts: DataFrame, first_lookup: DataFrame, second_lookup: DataFrame
) -> tuple[int, int] | None:
    """Return the block count for each lookup, or None if a grid join is not worthwhile."""
    if (
        is_broadcastable(first_lookup)
        or is_broadcastable(second_lookup)
        or has_tiny_input(facts)
    ):
        return None
    spark = facts.sparkSession
    fact_count = max(facts.count(), 1)
    (first_count, min_height), (second_count, min_width) = _count_rows_and_blocks(
        first_lookup
    ), _count_rows_and_blocks(second_lookup)
    num_tiles = max(
        spark.sparkContext.defaultParallelism, math.ceil(fact_count / _FACTS_PER_TILE)
    )
    # Replication is lowest when both lookups have the same block size.
    balanced_width = min(
        num_tiles, round(math.sqrt(num_tiles * second_count / first_count))
    )
    width = max(balanced_width, min_width)
    height = max(math.ceil(num_tiles / width), min_height)
    extra_replicas = first_count * (width - 1) + second_count * (height - 1)
    return (height, width) if extra_replicas < fact_count else None


def _count_rows_and_blocks(lookup: DataFrame) -> tuple[int, int]:
    """Return the row count (at least 1) and the minimum block count that meets the tile limits."""
    values_per_entry = {ArrayType: 1, MapType: 2}
    lengths = (
        greatest(size(field.name), lit(0)) * values_per_entry[type(field.dataType)]
        for field in lookup.schema
        if type(field.dataType) in values_per_entry
    )
    row_count, value_count = lookup.agg(
        F.count("*"), F.sum(sum(lengths, lit(0)))
    ).first()
    if not row_count:
        return 1, 1
    return row_count, math.ceil(
        max(row_count / _LOOKUP_ROWS_PER_TILE, value_count / _LOOKUP_VALUES_PER_TILE)
    )


def _assign_blocks(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    blocks: int,
    hot_keys: Mapping[int, int],
) -> list[DataFrame]:
    """Add ``_block`` to both sides. The salt buckets of a hot key map to consecutive blocks."""
    if hot_keys:
        bucket_counts = {
            key_hash: min(count, blocks) for key_hash, count in hot_keys.items()
        }
        sides = _salt_hot_keys(facts, lookup, keys, bucket_counts, "_block")
    else:
        sides = (df.withColumn("_block", lit(0)) for df in (facts, lookup))

    def get_block_id(df: DataFrame) -> Column:
        return ((pmod(_hash_keys(df, keys), blocks) + col("_block")) % blocks).cast(
            "int"
        )

    return [df.withColumn("_block", get_block_id(df)) for df in sides]


def _bitmap_position(df: DataFrame, keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = _hash_keys(df, keys)
    return pmod(shiftright(key_hash, 6), _BITMAP_WORDS), pmod(key_hash, 64).cast("int")


def _estimate_size(df: DataFrame) -> int:
    return _size(df._jdf.queryExecution().optimizedPlan())


def _size(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _estimate_input_size(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_size(scans.apply(i)) for i in range(scans.size()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns, widening integers so that equal int and bigint values hash the same."""
    integer_columns = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    return xxhash64(
        *(col(key).cast("bigint") if key in integer_columns else key for key in keys)
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    bucket_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))

    def get_bucket_count(df: DataFrame) -> Column:
        key_hash = _hash_keys(df, keys)
        return when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)

    # Unlike a random salt, a row hash is deterministic across task retries. Including the
    # partition id also distributes duplicate rows.
    row_hash = xxhash64(spark_partition_id(), *skewed_df.columns)
    return (
        skewed_df.withColumn(
            salt_column, pmod(row_hash, get_bucket_count(skewed_df)).cast("int")
        ),
        other_df.withColumn(
            salt_column, explode(sequence(lit(0), get_bucket_count(other_df) - 1))
        ),
    )
