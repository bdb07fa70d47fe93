"""Tests that joins and rankings return complete results and distribute hot keys across tasks."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from reelwise import session
from reelwise.operators.ranking import running_count, sort_with_salt, top_k
from reelwise.operators.ratings import get_rated_pairs
from reelwise.operators.skew import detect_hot_keys, prune_by_keys, skew_join
from tests.support import assert_rows, create_df, collect_rows, setting

ROW_COUNT = 9_000


@pytest.fixture
def facts(spark):
    """Skewed fact rows: a third are identical, a sixth have a null key, and the rest are unique."""
    n = col("id")
    key = when(n % 3 == 0, 7).when(n % 6 != 1, n)
    value = when(n % 3 != 0, n)
    return spark.range(ROW_COUNT, numPartitions=30).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def uncoalesced(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def count_key_rows_by_partition(df, key):
    key_partitions = df.select("key", spark_partition_id()).collect()
    return Counter(
        partition_id for row_key, partition_id in key_partitions if row_key == key
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, facts, nothing_is_small, how):
    lookup_rows = [
        (7, "a"),
        (7, "b"),
        (None, "c"),
        *((n, "d") for n in range(0, ROW_COUNT, 5)),
    ]
    lookup = create_df(spark, "key int, name string", lookup_rows)
    assert len(detect_hot_keys(facts, ["key"])) == 2
    assert_rows(
        skew_join(facts, lookup, ["key"], how),
        collect_rows(facts.join(lookup, "key", how)),
    )


def test_skew_join_distributes_duplicates_across_partitions(
    spark, facts, nothing_is_small, uncoalesced
):
    joined = skew_join(facts, spark.range(ROW_COUNT).toDF("key"), ["key"], like=facts)
    assert max(count_key_rows_by_partition(joined, 7).values()) < ROW_COUNT / 3 * 0.6


def test_skew_join_handles_hot_key_on_both_sides(spark, nothing_is_small, uncoalesced):
    df = spark.range(1_000).select(greatest(lit(900), "id"), "id")
    joined = skew_join(df.toDF("key", "a"), df.toDF("key", "b"), ["key"], many=True)
    assert joined.count() == joined.distinct().count() == 901 * 901 + 99
    partition_counts = joined.groupBy(spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 901 * 901 / 4


def test_skew_join_rejects_unsupported_join_types(facts):
    with pytest.raises(ValueError, match="full join"):
        skew_join(facts, facts, ["key"], "full")
    with pytest.raises(ValueError, match="many-to-many left join"):
        skew_join(facts, facts, ["key"], "left", many=True)


def test_pruning_requires_large_table_and_small_key_set(spark):
    small, large, huge = (spark.range(size).toDF("key") for size in (3, 10**6, 10**9))
    assert prune_by_keys(large, small, "key").count() == 3
    assert prune_by_keys(large, huge, "key") is large
    assert prune_by_keys(small, small, "key") is small


def test_bitmap_prunes_before_shuffle_without_false_negatives(
    spark, facts, nothing_is_small, capsys
):
    filter_keys = spark.range(-1_000, 1_000).select(col("id").cast("int").alias("key"))
    pruned = prune_by_keys(facts.distinct(), filter_keys, "key")
    pruned.explain()
    after_shuffle = capsys.readouterr().out.split("Exchange hashpartitioning(key")[0]
    assert "Join" not in after_shuffle
    actual_rows = set(collect_rows(pruned))
    required_rows = set(collect_rows(facts.filter("key < 1000")))
    assert required_rows <= actual_rows and len(actual_rows) < 1.05 * len(required_rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_count_continues_across_range_partitions(
    spark, nothing_is_small, uncoalesced, keys
):
    rows = [(n, [7, None, n % 50][n % 3], n % 4 > 0) for n in range(ROW_COUNT)]
    df = create_df(spark, "n int, key int, counts boolean", rows)
    expected = []
    for key in {row[1] for row in rows} if keys else [None]:
        group = [row for row in reversed(rows) if not keys or row[1] == key]
        expected += [
            (*row, total) for row, total in zip(group, accumulate(r[2] for r in group))
        ]
    assert_rows(running_count(df, keys, [desc("n")], "total", col("counts")), expected)


def test_salted_sort_distributes_duplicates_across_partitions(facts, uncoalesced):
    sorted_df = sort_with_salt(facts.dropna(subset="key"), "key")
    keys = [row.key for row in sorted_df.collect()]
    assert keys == sorted(keys)
    assert len(count_key_rows_by_partition(sorted_df, 7)) >= 3


def test_top_k_applies_limit_before_shuffle(facts, capsys):
    top_k(facts, ["key"], ["value"], 5).explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_rated_pairs_partition_count_scales_with_ratings(
    spark, nothing_is_small, monkeypatch, capsys
):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 10, raising=False)
    num_partitions = session.get_parallelism(spark) + 5
    pairs = [(n % 9 or None, n % 7) for n in range(10 * num_partitions)]
    ratings = create_df(spark, "user_id bigint, movie_id bigint", pairs)
    rated_pairs = get_rated_pairs(
        ratings, create_df(spark, "user_id bigint", zip([1, 1, 2, 99, None]))
    )
    rated_pairs.explain()
    _, _, join_inputs = capsys.readouterr().out.partition("SortMergeJoin")
    assert join_inputs.count(f", {num_partitions}), REPARTITION_BY_NUM") == 2
    assert_rows(rated_pairs, {pair for pair in pairs if pair[0] in (1, 2)})
