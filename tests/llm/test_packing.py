"""Test that packing places each token once, respects capacity and beats best-fit decreasing."""

import random
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import packing
from reelwise.llm.genetic import Island, lower_bound
from reelwise.llm.packing import EvolutionConfig
from reelwise.sources.tables import create_small_table
from tests.llm.samples import create_documents_df, generate_mixed_texts

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def generate_triplet_lengths(num_bins: int) -> list[int]:
    """Generate lengths that exactly fill ``num_bins`` bins of 1,000, a hard case for best fit."""
    rng, lengths = random.Random(0), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1_000 - first) // 2)
        lengths += [first, second, 1_000 - first - second]
    return lengths


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if all(space < length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def count_valid_sequences(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements), strict=True)
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def test_documents_can_be_reconstructed_from_packed_sequences(
    spark, encoder, document_ids
):
    texts = [*generate_mixed_texts(), "a " * 63, "a " * 64, "a " * 127]
    docs = create_documents_df(
        spark, [*enumerate(texts), (5, texts[5]), (None, "no id")]
    )
    pieces_df = packing.split_documents(docs, encoder, 64)
    placements_df = packing.pack(
        pieces_df.drop("ids"), 64, EvolutionConfig(pool_size=400)
    )
    rows = sorted(placements_df.collect())
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(pieces_df, placements_df).collect()
    }
    assert count_valid_sequences(rows, 64) == len(sequences)
    reconstructed = defaultdict(list)
    for row in rows:
        assert row.start == 64 * row.piece == len(reconstructed[row.doc_id])
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == {
        doc_id: document_ids(text) for doc_id, text in enumerate(texts)
    }


def test_pack_beats_best_fit_and_is_independent_of_partitioning(spark):
    lengths = generate_triplet_lengths(40)
    pieces_df = create_small_table(
        spark, PIECES_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    rows, repartitioned_rows = (
        sorted(packing.pack(pieces_df.repartition(n), 1_000).collect()) for n in (1, 7)
    )
    assert rows == repartitioned_rows
    assert (
        count_valid_sequences(rows, 1_000) <= 42 < best_fit_decreasing(lengths, 1_000)
    )


def test_single_island_evolution_improves_on_best_fit():
    lengths = generate_triplet_lengths(40)
    island = Island(np.array(lengths), 1_000, [0])
    (initial_solution,) = island.founders(1)
    best_solution = island.evolve([initial_solution], size=6, children=300)[0]
    assert initial_solution.max() + 1 == best_fit_decreasing(lengths, 1_000)
    assert (
        best_solution.max() + 1 <= 42
        and np.bincount(best_solution, lengths).max() <= 1_000
    )


def test_elite_solution_migrates_to_next_island():
    lengths = np.array(generate_triplet_lengths(20))
    config = EvolutionConfig(children=0)
    optimal_solution = np.arange(60) // 3
    first_epoch = packing._run_epoch(
        packing._build_population_table(0, [(0, 0, lengths, optimal_solution)]),
        1_000,
        config,
        0,
    )
    migrants = first_epoch.filter(first_epoch["island"].to_numpy() == 1)
    suboptimal_population = packing._build_population_table(
        0, [(1, 0, lengths, np.arange(60))]
    )
    second_epoch = packing._run_epoch(
        pa.concat_tables([suboptimal_population, migrants]), 1_000, config, 1
    )
    assert second_epoch["packing"][0].as_py() == optimal_solution.tolist()


def test_crossover_produces_valid_packing_and_inherits_whole_donor_bins():
    lengths = np.array(generate_triplet_lengths(30))
    island = Island(lengths, 1_000, [0])
    donor = np.arange(90, dtype=np.int32) // 3
    for parent in island.founders(20):
        child = island.crossover(parent, donor)
        bin_loads = np.bincount(child, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 1_000
        assert (np.ptp(child.reshape(-1, 3), axis=1) == 0).any()


def test_lower_bound_never_exceeds_optimum():
    rng = random.Random(1)
    for _ in range(60):
        lengths = np.array([rng.randint(1, 10) for _ in range(5)])
        assignments = product(*(range(item + 1) for item in range(5)))
        optimum = min(
            len(set(bins))
            for bins in assignments
            if np.bincount(bins, lengths).max() <= 10
        )
        assert -(-lengths.sum() // 10) <= lower_bound(lengths, 10) <= optimum


def test_pack_handles_ties_duplicate_rows_and_column_name_collisions(spark):
    rows = [(i % 5, 0, 5, "old", "old", "kept") for i in range(10)]
    pieces_df = create_small_table(
        spark, f"{PIECES_SCHEMA}, offset string, sequence_id string, pool string", rows
    )
    placements = packing.pack(pieces_df, 10).collect()
    assert count_valid_sequences(placements, 10) == 5
    assert [row.pool for row in placements] == ["kept"] * 10


def test_pack_handles_empty_input(spark, encoder):
    assert (
        packing.pack(
            packing.split_documents(create_documents_df(spark, []), encoder, 8), 8
        ).collect()
        == []
    )


def test_pack_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            create_small_table(
                spark, PIECES_SCHEMA, [(1, 0, None), (2, 0, 0), (3, 0, 9)]
            ),
            8,
        )
