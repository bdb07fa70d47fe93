"""Pairwise vector comparison using matrix multiplication over tiles of bounded size.

Vectors are hashed into blocks, and a shuffle co-locates two blocks as a tile. Each task multiplies
its tile and emits only qualifying pairs, so rejected pairs are never materialized as rows.

Inputs have the columns (group, blocks, id, features). Vectors are compared only within a
``group``. ``blocks`` is the number of blocks in that group, which lets a large group be
distributed across tasks.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sign,
    size,
    struct,
    when,
    xxhash64,
)

from reelwise.operators.ranking import top_k
from reelwise.operators.skew import prune_by_keys, materialize_if_large
from reelwise.operators.tile_products import (
    best_in_tile,
    linked_in_tile,
    similar_in_tile,
)
from reelwise.session import get_parallelism
from reelwise.sources.scratch import materialize

BLOCK_SIZE = 20_000

# A top-k search skips most of a tile, so replicating vectors to tiles dominates its cost.
# Larger blocks reduce replication.
SEARCH_BLOCK_SIZE = 75_000

# Fetch this multiple of k candidates before filtering out excluded items.
_OVERFETCH_FACTOR = 2

_MIN_BLOCK_SIZE = 200
_LINKS_PER_BLOCK = 5_000_000
_TILES_PER_TASK = 8
_MAX_TASKS = 100_000
_MATCH_SCHEMA = "id bigint, item_id bigint, score double"


def choose_block_count(
    num_vectors: int, block_size: int = BLOCK_SIZE, target_blocks: int = 1
) -> int:
    """Return enough blocks for ``block_size``, raised towards ``target_blocks`` if size permits."""
    return max(
        1,
        math.ceil(num_vectors / block_size),
        min(target_blocks, num_vectors // _MIN_BLOCK_SIZE),
    )


def select_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    """Select (id, features), cast to the types that tile tasks expect."""
    features = col("features").cast("array<double>")
    return vectors.select(col(id_column).cast("bigint").alias("id"), features)


def assign_single_group(vectors: DataFrame, blocks: int, copies: int) -> DataFrame:
    """Convert (id, features) to this module's input schema, with all rows in one group.

    If the replication factor (``copies``) is high, the table is repartitioned first so that
    replication also runs in parallel.
    """
    df = vectors.withColumns({"group": lit(0).cast("bigint"), "blocks": lit(blocks)})
    return df.repartition(blocks, "id") if copies > _TILES_PER_TASK else df


def similar_pairs(vectors: DataFrame, threshold: float, tiles: int) -> DataFrame:
    """Return (id, other_id, similarity) for pairs in a group with a cosine above ``threshold``.

    Each pair is computed once and returned in both directions. If ``vectors`` has an array column
    ``met_before``, pairs that match at any position are skipped, as an earlier group covers them.
    """
    replicas = vectors.withColumn("block", get_block_id("id", col("blocks")))
    replicas = replicas.withColumn("other", _explode_block_ids(col("blocks"))).drop(
        "blocks"
    )
    return pairs_between(replicas, threshold, tiles)


def pairs_between(copies: DataFrame, threshold: float, tiles: int) -> DataFrame:
    """Compute ``similar_pairs`` from vectors already replicated per (``block``, ``other``) pair."""
    block = col("block")
    other_block = col("other")
    low = least(block, other_block)
    high = greatest(block, other_block)
    copies = (
        copies.withColumn("tile", shiftright(high * (high + 1), 1) + low)
        .withColumn("side", sign(block - other_block))
        .drop("block", "other")
    )

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from similar_in_tile(pa.Table.from_batches(batches), threshold)

    schema = "id bigint, other_id bigint, similarity double"
    return _group_by_tile(copies, tiles).applyInArrow(compare_tile, schema)


def find_linked_pairs(
    vectors: DataFrame,
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Join two (id, via) tables on via, returning (id, other_id, similarity) above ``threshold``.

    The join output is never shuffled. Each tile receives one block per side, as id lists, along
    with their (id, features) ``vectors``. A pair with several links may be returned once per link.
    """
    target_blocks = math.ceil(
        math.sqrt(vectors.sparkSession.sparkContext.defaultParallelism)
    )
    min_blocks = choose_block_count(vectors.count(), block_size, target_blocks)
    height, width = (
        max(min_blocks, choose_block_count(links.count(), _LINKS_PER_BLOCK))
        for links in (left, right)
    )
    block = col("block")
    other_block = col("other")
    parts = []
    for side, links, blocks, other_blocks, tile in (
        (-1, left, height, width, block * width + other_block),
        (1, right, width, height, other_block * width + block),
    ):
        block_id = get_block_id("id", lit(blocks)).alias("block")
        valid_links = links.select(
            col("id").cast("bigint"), col("via").cast("bigint")
        ).dropna()
        adjacency_lists = valid_links.groupBy("via", block_id).agg(
            collect_set("id").alias("ids")
        )
        for df in (
            adjacency_lists.withColumn("side", lit(side)),
            vectors.select("*", block_id),
        ):
            exploded = df.withColumn("other", _explode_block_ids(lit(other_blocks)))
            parts.append(exploded.withColumn("tile", tile).drop("block", "other"))
    replicas = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from linked_in_tile(pa.Table.from_batches(batches), threshold)

    grouped = _group_by_tile(replicas.withColumn("group", lit(0)), height * width)
    return grouped.applyInArrow(
        compare_tile, "id bigint, other_id bigint, similarity double"
    )


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    tiles: int,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Return (id, rank, item_id, score) for each query's top ``k`` items by dot product.

    Ties go to the lower item id. Both inputs also have ``other_blocks``, the ``blocks`` value of
    the other input. ``exclusions`` holds pairs that must not match, with the schema of ``queries``
    but ``item_id`` in place of ``features``. Each exclusion is sent only to the tile it applies to,
    in one array per query and item block. If queries have a ``floor``, items that score below it
    may be omitted.
    """
    return rank_matches(_find_top_k_per_tile(queries, items, k, tiles, exclusions), k)


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` (id, item_id, score) rows per query, with their ``rank``."""
    top_matches = top_k(matches, ["id"], [desc("score"), "item_id"], k)
    return top_matches.select("id", "rank", "item_id", "score")


def find_exact_top_k(
    queries: DataFrame,
    items: DataFrame,
    row_counts: tuple[int, int],
    k: int,
    exclusions: DataFrame | None = None,
    block_size: int = SEARCH_BLOCK_SIZE,
) -> DataFrame:
    """Compute ``find_top_k_matches`` for two (id, features) tables with known ``row_counts``.

    Each vector of a large catalogue is shuffled once, regardless of how many tiles need it.

    ``exclusions`` is (id, item_id). Most excluded items would not reach the top ``k`` anyway, so
    tiles overfetch candidates without them, and only exclusions on candidate items are shuffled and
    applied as a post-filter. Queries left with too few items are retried with their exclusions
    pushed down to the tiles.
    """
    query_count, item_count = row_counts
    item_blocks = choose_block_count(item_count, block_size)
    target_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / item_blocks
    )
    query_blocks = choose_block_count(query_count, block_size, target_blocks)
    search_inputs = queries, query_blocks, items, item_blocks
    if exclusions is None:
        if item_blocks > 1:
            return rank_matches(_find_top_k_cartesian(*search_inputs, k), k)
        return find_top_k_matches(
            *_prepare_search_inputs(*search_inputs), k, query_blocks
        )

    num_candidates = _OVERFETCH_FACTOR * k
    if item_blocks > 1:
        candidates = _find_top_k_cartesian(*search_inputs, num_candidates)
    else:
        candidates = _find_top_k_per_tile(
            *_prepare_search_inputs(*search_inputs), num_candidates, query_blocks
        )
    matches = materialize(
        _drop_excluded_matches(materialize(candidates), exclusions, num_candidates, k)
    )
    complete_matches = matches.filter("is_full").drop("is_full")
    retry_ids = materialize_if_large(
        matches.filter(~col("is_full")).select("id").distinct()
    )
    # Target the same block count, so queries with the most exclusions do not skew a few tiles.
    retry_blocks = choose_block_count(retry_ids.count(), block_size, query_blocks)
    retry_queries = materialize(
        prune_by_keys(queries, retry_ids, "id").join(retry_ids, "id", "left_semi")
    )
    retry_exclusions = prune_by_keys(exclusions, retry_ids, "id")
    return complete_matches.unionByName(
        _find_top_k_with_exclusions(
            retry_queries, retry_blocks, items, item_blocks, k, retry_exclusions
        )
    )


def get_block_id(id_column: str, blocks: Column) -> Column:
    return pmod(xxhash64(id_column), blocks)


def _prepare_search_inputs(
    queries: DataFrame, query_blocks: int, items: DataFrame, item_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Convert queries and items to the input schema of ``find_top_k_matches``."""
    queries = assign_single_group(queries, query_blocks, copies=item_blocks)
    items = assign_single_group(items, item_blocks, copies=query_blocks)
    return (
        queries.withColumn("other_blocks", lit(item_blocks)),
        items.withColumn("other_blocks", lit(query_blocks)),
    )


def _drop_excluded_matches(
    candidates: DataFrame, exclusions: DataFrame, length: int, k: int
) -> DataFrame:
    """Drop excluded items from each query's top ``length`` candidates, re-rank and keep ``k``.

    ``is_full`` is true if few enough were dropped that no item beyond ``length`` could reach the
    top ``k``. Rows where it is false serve only to identify the queries to retry.
    """
    candidate_items = materialize_if_large(candidates.select("item_id").distinct())
    exclusions_by_query = (
        prune_by_keys(exclusions, candidate_items, "item_id")
        .groupBy(col("id").cast("bigint").alias("id"))
        .agg(collect_set("item_id").alias("banned"))
    )
    rank = col("rank")
    is_excluded = array_contains("banned", col("item_id"))
    num_excluded_above = size(
        F.filter("struck_ranks", lambda excluded_rank: excluded_rank < rank)
    )
    is_full = size("struck_ranks") <= length - k
    return (
        rank_matches(candidates, length)
        .join(exclusions_by_query, "id", "left")
        .select(
            "id",
            "rank",
            "item_id",
            "score",
            when(is_excluded, rank).alias("struck_rank"),
        )
        .withColumn(
            "struck_ranks", collect_list("struck_rank").over(Window.partitionBy("id"))
        )
        .filter(isnull("struck_rank") | ~is_full)
        .withColumn("rank", rank - num_excluded_above)
        .filter(rank <= k)
        .select("id", "rank", "item_id", "score", is_full.alias("is_full"))
    )


def _find_top_k_with_exclusions(
    queries: DataFrame,
    query_blocks: int,
    items: DataFrame,
    item_blocks: int,
    k: int,
    exclusions: DataFrame,
) -> DataFrame:
    """Find ranked matches with exclusions applied per tile, which requires replicating vectors."""
    item_ids = items.select(col("id").alias("item_id"))
    exclusions = prune_by_keys(exclusions, item_ids, "item_id").select(
        lit(0).alias("group"),
        lit(query_blocks).alias("blocks"),
        lit(item_blocks).alias("other_blocks"),
        col("id").cast("bigint"),
        col("item_id").cast("bigint"),
    )
    search_inputs = _prepare_search_inputs(queries, query_blocks, items, item_blocks)
    return find_top_k_matches(*search_inputs, k, query_blocks * item_blocks, exclusions)


def _find_top_k_per_tile(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    tiles: int,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates per tile for ``find_top_k_matches``."""
    blocks = col("blocks")
    other_blocks = col("other_blocks")
    queries = queries.withColumn("other", _explode_block_ids(other_blocks))
    queries = queries.withColumn("banned", array().cast("array<bigint>"))
    if exclusions is not None:
        item_block = get_block_id("item_id", other_blocks).alias("other")
        per_tile = exclusions.groupBy(
            "group", "blocks", "other_blocks", "id", item_block
        )
        tile_exclusions = per_tile.agg(
            collect_set("item_id").alias("banned"), array().alias("features")
        )
        queries = queries.unionByName(tile_exclusions, allowMissingColumns=True)
    queries = queries.withColumn(
        "tile", get_block_id("id", blocks) * other_blocks + col("other")
    )
    items = items.withColumn("other", _explode_block_ids(other_blocks))
    items = items.withColumn("tile", col("other") * blocks + get_block_id("id", blocks))
    query_tiles, item_tiles = (
        _group_by_tile(df.drop("blocks", "other_blocks", "other"), tiles)
        for df in (queries, items)
    )
    return query_tiles.cogroup(item_tiles).applyInArrow(
        lambda query_rows, item_rows: best_in_tile(query_rows, item_rows, k),
        _MATCH_SCHEMA,
    )


def _find_top_k_cartesian(
    queries: DataFrame, query_blocks: int, items: DataFrame, item_blocks: int, k: int
) -> DataFrame:
    """Find per-tile candidates with a cross join, which rereads blocks to avoid replication."""

    def pack_blocks(vectors: DataFrame, blocks: int, output_column: str) -> DataFrame:
        with_block_id = vectors.withColumn(
            "block", get_block_id("id", lit(blocks)).cast("int")
        )
        block_rows = collect_list(struct(*vectors.columns)).alias(output_column)
        return (
            with_block_id.repartitionById(blocks, "block")
            .groupBy("block")
            .agg(block_rows)
            .select(output_column)
        )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(batch["queries"], batch["items"]):
                tables = (pa.Table.from_struct_array(block.values) for block in tile)
                yield from best_in_tile(*tables, k).to_batches()

    queries_without_exclusions = queries.withColumn(
        "banned", array().cast("array<bigint>")
    )
    packed_items = pack_blocks(items.select("id", "features"), item_blocks, "items")
    packed_queries = pack_blocks(queries_without_exclusions, query_blocks, "queries")
    block_pairs = packed_queries.crossJoin(packed_items.hint("shuffle_replicate_nl"))
    return block_pairs.coalesce(_MAX_TASKS).mapInArrow(search_tiles, _MATCH_SCHEMA)


def _explode_block_ids(blocks: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), blocks - 1))


def _group_by_tile(df: DataFrame, tiles: int) -> GroupedData:
    """Partition tiles evenly. They are small but compute-heavy, so they must not be coalesced."""
    num_partitions = min(
        tiles,
        _MAX_TASKS,
        max(get_parallelism(df.sparkSession), tiles // _TILES_PER_TASK),
    )
    partition_id = pmod(F.hash("group") + col("tile"), lit(num_partitions)).cast("int")
    partitioned = df.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    # Re-alias the columns to avoid ambiguous references when a table is cogrouped with itself.
    return partitioned.toDF(*partitioned.columns).groupBy("task", "group", "tile")
