"""Exact top-k Hamming distance search over binary codes.

Codes are hash-partitioned into shards and queries into blocks, both of bounded size. Each
(block, shard) pair is processed in one task, where an incremental multi-index search finds the
shard's k nearest codes without computing most distances. The per-shard results are then merged.

Shards are searched in waves of increasing size. A query's current kth distance (the ``reach``
column) caps its search radius in the next wave, and tasks emit nothing beyond it. Most shard
searches therefore stop close to the final kth distance, and the number of rows per query scales
with the number of waves rather than the number of shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    rpad,
    sequence,
)

from reelwise.llm.multi_index import MultiIndex
from reelwise.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from reelwise.operators.ranking import top_k
from reelwise.sources.scratch import materialize

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, distance bigint"

# Factor by which the total number of shards searched grows with each wave.
_WAVE_GROWTH = 8


def sign_code(vector: Column | str) -> Column:
    """Encode an array as one bit per element, set if positive. Null or empty arrays yield null."""

    def pack_signs(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        offsets = lengths_to_offsets((lengths + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], lengths)] = (
            vectors.flatten().fill_null(0).to_numpy() > 0
        )
        codes = to_binary(np.packbits(bits), offsets).cast(pa.binary())
        return codes.take(pa.array(np.arange(len(codes)), mask=lengths == 0))

    return arrow_udf(pack_signs, "binary")(vector)


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_bytes: int = 2**24,
    block_queries: int = 2**14,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by Hamming distance.

    Both inputs have columns (vec_id, code), where ``code`` is binary. Other columns are ignored.
    Rows without an id or a code are dropped, shorter codes are zero-padded, and duplicate ids are
    resolved by keeping the greatest code.

    Returns (query_id, rank, vec_id, distance). Ties are broken by the lower id, and a query that
    is also in the corpus matches itself. A corpus with fewer than ``k`` rows yields fewer
    neighbours, and an empty corpus yields none.
    """
    queries, corpus = materialize(_deduplicate_codes(queries)), _deduplicate_codes(
        corpus
    )
    # Among identical codes, only the k lowest ids can appear in a result.
    corpus = materialize(top_k(corpus, ["code"], ["vec_id"], k).drop("rank"))
    (n_queries, query_width), (n_codes, code_width) = (
        df.agg(count("*"), coalesce(F.max(length("code")), lit(1))).first()
        for df in (queries, corpus)
    )
    width = max(query_width, code_width)
    n_shards = max(1, math.ceil(n_codes * (width + 8) / shard_bytes))
    padded_code = rpad("code", width, lit(b"\0"))
    queries = queries.withColumn("code", padded_code)
    corpus = corpus.withColumns(
        {"code": padded_code, "shard": pmod(F.hash("vec_id"), n_shards)}
    )

    def search(wave_queries: DataFrame, wave: range) -> DataFrame:
        target_blocks = math.ceil(
            corpus.sparkSession.sparkContext.defaultParallelism / len(wave)
        )
        n_blocks = max(
            1, math.ceil(n_queries / block_queries), min(target_blocks, n_queries)
        )
        return _search_wave(
            wave_queries.fillna({"reach": 8 * width}), n_blocks, corpus, wave, k
        )

    wave = range(1)
    neighbours = _rank_neighbours(
        search(queries.withColumn("reach", lit(None).cast("bigint")), wave), k
    )
    while wave.stop < n_shards:
        wave, neighbours = range(
            wave.stop, min(wave.stop * _WAVE_GROWTH, n_shards)
        ), materialize(neighbours)
        kth_distances = (
            neighbours.filter(col("rank") == k)
            .select("query_id", "distance")
            .toDF("vec_id", "reach")
        )
        candidates = search(queries.join(kth_distances, "vec_id", "left"), wave)
        neighbours = _rank_neighbours(
            candidates.unionByName(neighbours.drop("rank")), k
        )
    return neighbours


def _search_wave(
    queries: DataFrame, n_blocks: int, corpus: DataFrame, wave: range, k: int
) -> DataFrame:
    def replicate_and_group(
        df: DataFrame, key_column: str, key_values: range
    ) -> GroupedData:
        exploded_key = explode(sequence(lit(key_values[0]), lit(key_values[-1])))
        replicated = df.withColumn(key_column, exploded_key).repartition(
            len(wave) * n_blocks, "shard", "block"
        )
        return replicated.groupBy("shard", "block")

    codes = corpus.filter(col("shard").between(wave[0], wave[-1]))
    return (
        replicate_and_group(
            queries.withColumn("block", pmod(F.hash("vec_id"), n_blocks)), "shard", wave
        )
        .cogroup(replicate_and_group(codes, "block", range(n_blocks)))
        .applyInArrow(lambda block, shard: _search(block, shard, k), _NEIGHBOURS_SCHEMA)
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_k(candidates, ["query_id"], ["distance", "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "distance")


def _deduplicate_codes(codes: DataFrame) -> DataFrame:
    valid_codes = codes.filter(col("vec_id").isNotNull() & (length("code") > 0))
    return valid_codes.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("code").alias("code")
    )


def _search(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    def to_code_matrix(table: pa.Table) -> np.ndarray:
        return from_binary(table["code"].combine_chunks())[0].reshape(len(table), -1)

    shard = shard.sort_by("vec_id")
    max_distances = block["reach"].to_numpy()
    distances = indices = np.empty((len(block), 0), np.int64)
    if len(block) and len(shard):
        distances, indices = MultiIndex(to_code_matrix(shard)).nearest(
            to_code_matrix(block), k, max_distances
        )
    return pa.table(
        {
            "query_id": np.repeat(block["vec_id"].to_numpy(), indices.shape[1]),
            "vec_id": shard["vec_id"].to_numpy()[indices.ravel()],
            "distance": distances.ravel(),
        }
    ).filter((distances <= max_distances[:, None]).ravel())
