"""Best-fit packing of documents into training sequences, using an island-model genetic algorithm.

Pieces are hash-partitioned into pools of bounded size, so every pool reflects the corpus's length
distribution regardless of source. Each pool is evolved by several islands, one Spark group each.
After each epoch, a shuffle migrates every island's best packing to the next island in its ring.
The search uses only lengths; token ids are not shuffled until ``assemble_sequences`` is used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelwise.llm.corpus import iter_blocks, deduplicate_by_id
from reelwise.llm.genetic import Island, cost
from reelwise.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    to_binary,
)
from reelwise.llm.tokenizing import Encoder
from reelwise.sources.scratch import materialize

_PIECE_ORDER = [
    ("doc_id", "ascending"),
    ("piece", "ascending"),
    ("length", "ascending"),
]
_POPULATION_SCHEMA = (
    "pool bigint, island int, place int, lengths array<int>, packing array<int>"
)
_MIGRANT = -1

# With more islands than this, each task evolves several islands sequentially.
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings.

    Each island generates ``children`` offspring per epoch, stopping early at a proven optimum.
    """

    pool_size: int = 16_384
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children: int = 40
    seed: int = 0


def split_documents(docs: DataFrame, encode: Encoder, capacity: int) -> DataFrame:
    """Tokenize documents and split them every ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids). ``ids`` holds little-endian unsigned 32-bit
    integers, and ``start`` is the piece's token offset in its document. Null text is encoded as
    empty text, and rows with the same id count as one document (see ``deduplicate_by_id``).
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            token_ids, offsets = from_lists(encode(block["text"]))
            piece_counts = -(-np.diff(offsets) // capacity)
            rows = np.repeat(np.arange(len(block)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                offsets[rows] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary(token_ids.astype("<u4"), piece_offsets).cast(
                        pa.binary()
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return deduplicate_by_id(docs).mapInArrow(split_batches, schema)


def pack(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of (doc_id, piece, length, ...).

    Each sequence holds at most ``capacity`` tokens, contiguous from offset 0. No pool uses more
    sequences than best-fit decreasing would. The result is deterministic given the rows and seed;
    ties are broken by (doc_id, piece), and duplicate rows are placed separately. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if a length is null
    or outside the range 1 to ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    is_valid_length = col("length").between(1, capacity)
    n_pieces, n_valid = pieces.agg(count("*"), count_if(is_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces do not have 1 to {capacity} tokens"
        )
    n_pools = max(1, math.ceil(n_pieces / config.pool_size))
    # sequence_id temporarily holds the pool id until the piece is assigned to a sequence.
    pooled = pieces.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "piece"), n_pools)
    )

    def init_pool(key: tuple, rows: pa.Table) -> pa.Table:
        return _init_islands(key[0].as_py(), rows, config)

    def make_epoch_fn(epoch: int):
        return lambda rows: _run_epoch(rows, capacity, config, epoch)

    lengths = pooled.select("sequence_id", "doc_id", "piece", "length")
    populations = lengths.groupBy("sequence_id").applyInArrow(
        init_pool, _POPULATION_SCHEMA
    )
    # Populations are small but compute-heavy, so repartition explicitly to prevent coalescing.
    n_tasks = min(n_pools * config.islands, _MAX_TASKS)
    for epoch in range(config.epochs):
        islands = populations.repartition(n_tasks, "pool", "island").groupBy(
            "pool", "island"
        )
        populations = islands.applyInArrow(make_epoch_fn(epoch), _POPULATION_SCHEMA)
    elites = materialize(
        populations.filter(col("place") == 0).select("pool", "island", "packing")
    )
    schema = pooled.withColumn("offset", lit(0).cast("bigint")).schema
    with_elites = pooled.groupBy("sequence_id").cogroup(elites.groupBy("pool"))
    return with_elites.applyInArrow(_place_pieces, schema)


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Build packed sequences as (sequence_id, ids, doc_ids, offsets), with one offset per piece."""
    join_keys = ["doc_id", "piece"]
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.select(*join_keys, "ids")
        .join(placements.select(*join_keys, "sequence_id", "offset"), join_keys)
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _init_islands(pool_id: int, pieces: pa.Table, config: EvolutionConfig) -> pa.Table:
    lengths = pieces.sort_by(_PIECE_ORDER)["length"].to_numpy()
    return _build_population_table(
        pool_id, [(island_id, 0, lengths, None) for island_id in range(config.islands)]
    )


def _run_epoch(
    rows: pa.Table, capacity: int, config: EvolutionConfig, epoch: int
) -> pa.Table:
    """Evolve one island, including its incoming migrant, and migrate its best packing."""
    pool_id = rows["pool"][0].as_py()
    island_id = rows["island"][0].as_py()
    lengths, _ = from_lists(rows["lengths"].drop_null())
    island = Island(lengths, capacity, [config.seed, pool_id, island_id, epoch])
    packings, _ = from_lists(rows.sort_by("place")["packing"].drop_null())
    packings = list(packings.reshape(-1, len(lengths))) or island.founders(
        config.population
    )
    best, *others = island.evolve(packings, config.population, config.children)
    non_elites = [
        (island_id, rank, None, packing) for rank, packing in enumerate(others, 1)
    ]
    migrant = ((island_id + 1) % config.islands, _MIGRANT, None, best)
    return _build_population_table(
        pool_id, [(island_id, 0, lengths, best), *non_elites, migrant]
    )


def _build_population_table(pool_id: int, rows: list[tuple]) -> pa.Table:
    """Build a population table from (island, place, lengths, packing) tuples.

    Only the first row of each island stores the lengths.
    """
    island_ids, ranks, lengths, packings = zip(*rows, strict=True)
    return pa.table(
        {
            "pool": pa.repeat(pool_id, len(rows)),
            "island": pa.array(island_ids, pa.int32()),
            "place": pa.array(ranks, pa.int32()),
            "lengths": pa.array(lengths, pa.list_(pa.int32())),
            "packing": pa.array(packings, pa.list_(pa.int32())),
        }
    )


def _place_pieces(pieces: pa.Table, elites: pa.Table) -> pa.Table:
    """Assign a pool's sequence ids and offsets using the best packing across its islands."""
    pieces = pieces.sort_by(_PIECE_ORDER)
    lengths = pieces["length"].to_numpy()
    packings, _ = from_lists(elites.sort_by("island")["packing"])
    bins = min(
        packings.reshape(-1, len(lengths)), key=lambda packing: cost(lengths, packing)
    )
    order = stable_argsort(bins)
    bins = bins[order]
    starts = lengths_to_offsets(lengths[order])[:-1]
    sequence_ids = pieces["sequence_id"].to_numpy() << 32 | bins
    return (
        pieces.drop_columns("sequence_id")
        .take(order)
        .append_column("sequence_id", pa.array(sequence_ids))
        .append_column("offset", pa.array(starts - starts[np.searchsorted(bins, bins)]))
    )
