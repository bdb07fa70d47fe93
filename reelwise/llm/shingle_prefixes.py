"""Compute shingle set prefixes for prefix filtering, using a global rarest-first ordering.

Two sets can be similar only if their prefixes (their rarest shingles) overlap. Computing prefixes
requires counting every shingle in every document, which is the largest shuffle in a similarity
join. To reduce it, shingles are shuffled as 32-bit hashes within a bucket, packed into arrays
rather than rows, and only those occurring at least twice are shuffled back. Shingles that collide
on both bucket and hash are counted as one, which can add candidates but never drops any.

Hot shingles would skew their buckets, so they are counted up front from partial aggregates and
partitioned by document id instead.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, pmod
from xxhash import xxh3_128_digest

from reelwise.llm.corpus import iter_blocks, cache_per_worker
from reelwise.llm.hash_table import FingerprintTable
from reelwise.llm.ragged import (
    LOW_32,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
    run_offsets,
    stable_argsort,
    to_lists,
)
from reelwise.llm.shingles import shingle_sets
from reelwise.session import get_parallelism

# Each block reports shingles found in at least this many of its documents. Those with the highest
# total counts are treated as hot; their number is capped because they are broadcast.
_BLOCK_FREQUENCY_THRESHOLD = 4
_MAX_HOT_SHINGLES = 2**20
_HOT_BUCKET = -1

_MAX_TASKS = 100_000

_PROFILES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, "
    "frequent array<struct<shingle: bigint, texts: bigint, first_doc: bigint>>"
)
_BUCKETED_SHINGLES_SCHEMA = "bucket int, doc_id array<bigint>, bits array<int>"
_SHARED_SHINGLES_SCHEMA = (
    "shard int, doc_id array<bigint>, bits array<int>, tier array<tinyint>, "
    "first_doc array<bigint>, bucket bigint"
)
_PREFIXES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, copies bigint, n_shared bigint, anchor bigint, "
    "prefix array<bigint>, template binary"
)


class _HotShingles(NamedTuple):
    table: FingerprintTable
    texts: np.ndarray
    first_doc: np.ndarray


def profile_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return (doc_id, n_shingles, digest, frequent) for each document's shingle set.

    Identical sets have the same digest. The first row of each block lists its frequent shingles.
    """

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            hashes, offsets = shingle_sets(block["text"], shingle_size)
            digests = [
                xxh3_128_digest(hashes[start:stop]) for start, stop in pairwise(offsets)
            ]
            frequent = _find_frequent_shingles(
                hashes, np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "frequent": to_lists(frequent, [0] + [len(frequent)] * len(block)),
                }
            )

    return docs.mapInArrow(profile_partition, _PROFILES_SCHEMA)


def compute_prefixes(
    docs: DataFrame,
    profiles: DataFrame,
    distinct_sets: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    shingles_per_bucket: int,
    hot_threshold: int,
) -> DataFrame:
    """Return (doc_id, n_shingles, copies, n_shared, anchor, prefix, template) for candidate sets.

    ``distinct_sets`` has one (doc_id, n_shingles, copies) row per set, keyed by its lowest doc_id.
    Shingles unique to a document sort first and are omitted from ``prefix``; sets left with an
    empty prefix are dropped. ``n_shared`` counts the set's non-unique shingles. ``anchor`` is the
    lowest doc_id containing any prefix shingle, so similar sets tend to have the same anchor.

    Equal-size sets with the same hot shingles and otherwise only unique ones have the same overlap
    with any other set. If they are also similar to each other, they get the same ``template``.
    """
    spark = docs.sparkSession
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    # A prime partition count distributes ids evenly even if they increase by a fixed stride.
    n_partitions = _next_prime(
        max(get_parallelism(spark), math.ceil(total_shingles / shingles_per_bucket))
    )
    hot_shingles = _collect_hot_shingles(profiles, hot_threshold)
    get_hot_shingles = cache_per_worker(spark, lambda: hot_shingles)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield from _bucket_shingles(
                block, shingle_size, n_partitions, get_hot_shingles()
            ).to_batches()

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        # Groups are evenly sized, so assign them to tasks round-robin. Hashing would cause skew.
        return df.repartitionById(min(n_partitions, _MAX_TASKS), key).groupBy(key)

    shared_shingles = repartition_and_group(
        docs.mapInArrow(assign_buckets, _BUCKETED_SHINGLES_SCHEMA), "bucket"
    ).applyInArrow(
        lambda bucket: _find_shared_shingles(bucket, n_partitions, get_hot_shingles()),
        _SHARED_SHINGLES_SCHEMA,
    )
    shard = pmod("doc_id", n_partitions).cast("int").alias("shard")
    return (
        repartition_and_group(
            distinct_sets.select("doc_id", "n_shingles", "copies", shard), "shard"
        )
        .cogroup(repartition_and_group(shared_shingles, "shard"))
        .applyInArrow(
            lambda sets, shared: _extract_prefixes(sets, shared, threshold_pct),
            _PREFIXES_SCHEMA,
        )
    )


def _find_frequent_shingles(hashes: np.ndarray, doc_ids: np.ndarray) -> pa.StructArray:
    sorted_hashes = np.sort(hashes)
    lag = _BLOCK_FREQUENCY_THRESHOLD - 1
    shingles = np.unique(
        sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
    )
    entries = FingerprintTable.of(shingles).find(hashes)
    entries, doc_ids = entries[entries >= 0], doc_ids[entries >= 0]
    min_doc_ids = np.full(len(shingles), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, entries, doc_ids)
    columns = [shingles, np.bincount(entries), min_doc_ids]
    return pa.StructArray.from_arrays(columns, ["shingle", "texts", "first_doc"])


def _collect_hot_shingles(profiles: DataFrame, hot_threshold: int) -> _HotShingles:
    hot_shingles = (
        profiles.select(inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"), F.min("first_doc").alias("first_doc"))
        .filter(col("texts") >= hot_threshold)
        .orderBy(desc("texts"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    shingles, doc_freqs, min_doc_ids = (
        column.to_numpy() for column in hot_shingles.columns
    )
    return _HotShingles(FingerprintTable.of(shingles), doc_freqs, min_doc_ids)


def _bucket_shingles(
    block: pa.RecordBatch,
    shingle_size: int,
    n_partitions: int,
    hot_shingles: _HotShingles,
) -> pa.Table:
    """Assign shingles to buckets, using negative bucket ids for hot shingles.

    A document's output is independent of the rest of its block, so counts stay deterministic when
    a failed task is retried with its rows in a different order.
    """
    hashes, offsets = shingle_sets(block["text"], shingle_size)
    doc_ids = np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
    buckets = (hashes >> 32) % n_partitions
    bits = hashes.astype(np.int32)
    entries = hot_shingles.table.find(hashes)
    hot_indices = np.flatnonzero(entries >= 0)
    buckets[hot_indices], bits[hot_indices] = (
        _HOT_BUCKET - doc_ids[hot_indices] % n_partitions,
        entries[hot_indices],
    )
    return _group_by_key("bucket", buckets, doc_id=doc_ids, bits=bits)


def _find_shared_shingles(
    rows: pa.Table, n_partitions: int, hot_shingles: _HotShingles
) -> pa.Table:
    """Count a bucket's shingles and return those in multiple documents, grouped by document shard."""
    bucket = max(rows["bucket"][0].as_py(), _HOT_BUCKET)
    (doc_ids, _), (bits, _) = from_lists(rows["doc_id"]), from_lists(rows["bits"])
    if bucket < 0:
        doc_freqs = hot_shingles.texts[bits]
        min_doc_ids = hot_shingles.first_doc[bits]
    else:
        order = stable_argsort(bits)
        offsets = run_offsets(bits[order])
        is_shared = np.diff(offsets) > 1
        doc_freqs = np.diff(offsets)[is_shared]
        order = order[concat_ranges(offsets[:-1][is_shared], doc_freqs)]
        min_doc_ids = np.minimum.reduceat(
            doc_ids[order], lengths_to_offsets(doc_freqs)[:-1]
        )
        # Restore the input order so each document's entries are contiguous and compress well.
        inverse_order = stable_argsort(order)
        doc_freqs, min_doc_ids = (
            np.repeat(doc_freqs, doc_freqs)[inverse_order],
            np.repeat(min_doc_ids, doc_freqs)[inverse_order],
        )
        doc_ids = doc_ids[order[inverse_order]]
        bits = bits[order[inverse_order]]
    tiers = (2 * np.log2(doc_freqs)).astype(np.int8)
    shared = _group_by_key(
        "shard",
        doc_ids % n_partitions,
        doc_id=doc_ids,
        bits=bits,
        tier=tiers,
        first_doc=min_doc_ids,
    )
    return shared.append_column("bucket", pa.repeat(bucket, len(shared)))


def _extract_prefixes(sets: pa.Table, shared: pa.Table, threshold_pct: int) -> pa.Table:
    sets = sets.drop_columns("shard").sort_by("doc_id")
    doc_ids, offsets = from_lists(shared["doc_id"])
    # Map entries from duplicate documents to a sentinel row that gets no prefix.
    set_doc_ids = sets["doc_id"].to_numpy()
    rows = np.searchsorted(set_doc_ids, doc_ids)
    rows[np.append(set_doc_ids, 0)[rows] != doc_ids] = len(sets)
    n_shared = np.bincount(rows, minlength=len(sets) + 1)[:-1]
    min_overlaps = -(-threshold_pct * sets["n_shingles"].to_numpy() // 100)
    is_candidate = n_shared >= min_overlaps
    n_shared, prefix_lengths = (
        n_shared[is_candidate],
        (n_shared - min_overlaps + 1)[is_candidate],
    )

    candidate_entries = np.flatnonzero(np.append(is_candidate, False)[rows])
    bits, tiers, min_doc_ids = (
        from_lists(shared[name])[0][candidate_entries]
        for name in ("bits", "tier", "first_doc")
    )
    buckets = shared["bucket"].to_numpy()[row_indices(offsets)[candidate_entries]]
    keys = bits.astype(np.int64) << 32 | buckets & LOW_32
    order = np.lexsort((keys, tiers, rows[candidate_entries]))
    offsets = lengths_to_offsets(n_shared)
    prefix_indices = order[concat_ranges(offsets[:-1], prefix_lengths)]
    sets = sets.filter(is_candidate)
    anchors = np.minimum.reduceat(
        min_doc_ids[prefix_indices], lengths_to_offsets(prefix_lengths)[:-1]
    )
    templates = _compute_template_digests(
        keys[order], offsets, sets["n_shingles"].to_numpy(), threshold_pct
    )
    return (
        sets.append_column("n_shared", pa.array(n_shared))
        .append_column("anchor", pa.array(anchors))
        .append_column(
            "prefix", to_lists(keys[prefix_indices], lengths_to_offsets(prefix_lengths))
        )
        .append_column("template", templates)
    )


def _compute_template_digests(
    keys: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> pa.Array:
    n_shared = np.diff(offsets)
    all_hot = row_sums(keys.astype(np.int32) == _HOT_BUCKET, offsets) == n_shared
    digests = [None] * len(sizes)
    for row in np.flatnonzero(
        all_hot & (100 * n_shared >= threshold_pct * (2 * sizes - n_shared))
    ):
        digests[row] = xxh3_128_digest(
            np.append(keys[offsets[row] : offsets[row + 1]], sizes[row])
        )
    return pa.array(digests, pa.binary())


def _group_by_key(key_column: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per distinct key, collecting each column's values into a list."""
    order = stable_argsort(keys)
    offsets = run_offsets(keys[order])
    list_columns = {
        column: to_lists(values[order], offsets) for column, values in columns.items()
    }
    return pa.table(
        {key_column: keys[order[offsets[:-1]]].astype(np.int32), **list_columns}
    )


def _next_prime(lower_bound: int) -> int:
    return next(
        n for n in count(lower_bound) if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
