"""Tests for multi-index Hamming search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelwise.llm import hamming
from reelwise.llm.multi_index import MultiIndex
from reelwise.sources.tables import create_small_table

CODES_SCHEMA = "vec_id bigint, code binary"


def generate_clustered_codes(
    count: int, width: int, noise: float, clusters: int = 20
) -> np.ndarray:
    rng = np.random.default_rng(width)
    centroids = rng.integers(0, 256, (clusters, width), np.uint8)
    bit_flips = np.packbits(rng.random((count, 8 * width)) < noise, axis=1)
    return centroids[rng.integers(clusters, size=count)] ^ bit_flips


def brute_force_knn(queries: np.ndarray, codes: np.ndarray, k: int):
    distances = np.unpackbits(queries[:, None] ^ codes, axis=2).sum(axis=2)
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(distances, indices, axis=1), indices


@pytest.mark.parametrize("count", [1, 7, 3_000])
@pytest.mark.parametrize(
    "width, noise", [(1, 0.5), (3, 0.0), (8, 0.5), (8, 0.05), (21, 0.1)]
)
def test_single_shard_search_matches_brute_force(count, width, noise):
    codes = generate_clustered_codes(count, width, noise)
    queries = np.concatenate([codes[:20], ~codes[:5]])
    assert np.array_equal(
        MultiIndex(codes).nearest(queries, 10), brute_force_knn(queries, codes, 10)
    )


def test_search_terminates_early_without_full_scan():
    codes = generate_clustered_codes(20_000, 8, 0.03, clusters=500)
    index = MultiIndex(codes)
    index.nearest(codes[:50], 10)
    assert index.verified < 0.02 * 50 * len(codes)


def test_search_radius_prunes_candidates_without_losing_matches():
    codes = generate_clustered_codes(20_000, 8, 0.5)
    radii = np.arange(20)
    unbounded_index = MultiIndex(codes)
    bounded_index = MultiIndex(codes)
    distances, indices = unbounded_index.nearest(codes[:20], 10)
    bounded_distances, bounded_indices = bounded_index.nearest(codes[:20], 10, radii)
    within_radius = distances <= radii[:, None]
    assert np.array_equal(bounded_distances <= radii[:, None], within_radius)
    assert np.array_equal(bounded_indices[within_radius], indices[within_radius])
    assert bounded_index.verified < unbounded_index.verified / 3


@pytest.mark.parametrize("shard_bytes", [3_000, 1_400])
def test_search_across_shards_and_blocks_matches_brute_force_under_skew(
    spark, shard_bytes
):
    codes = generate_clustered_codes(900, 8, 0.2)
    codes[::3] = codes[0]
    df = create_small_table(
        spark, CODES_SCHEMA, [(n - 450, bytes(code)) for n, code in enumerate(codes)]
    )
    df = df.withColumns({name: lit("extra") for name in ("rank", "shard", "distance")})
    queries = df.filter("vec_id % 25 = 0")
    actual = hamming.find_nearest_codes(queries, df, 5, shard_bytes, block_queries=15)
    distances, indices = brute_force_knn(codes[::25], codes, 5)
    assert sorted(actual.collect()) == [
        (25 * query - 450, rank + 1, indices[query, rank] - 450, distances[query, rank])
        for query, rank in np.ndindex(indices.shape)
    ]


def test_incomplete_top_k_is_filled_from_later_shards(spark):
    df = create_small_table(
        spark, CODES_SCHEMA, [(bits, bytes([2**bits - 1])) for bits in range(9)]
    )
    actual = hamming.find_nearest_codes(df.filter("vec_id = 0"), df, 9, shard_bytes=9)
    assert sorted(actual.collect()) == [(0, bits + 1, bits, bits) for bits in range(9)]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [
        (1, b"\xff"),
        (1, b"\xff"),
        (2, b"\xff\x01"),
        (3, None),
        (4, b""),
        (None, b"\xff"),
    ]
    df = create_small_table(spark, CODES_SCHEMA, rows)
    empty_df = create_small_table(spark, CODES_SCHEMA, [])
    actual = hamming.find_nearest_codes(df, df).collect()
    assert sorted(actual) == [(1, 1, 1, 0), (1, 2, 2, 1), (2, 1, 2, 0), (2, 2, 1, 1)]
    assert hamming.find_nearest_codes(df, empty_df).collect() == []
    assert hamming.find_nearest_codes(empty_df, df).collect() == []


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), 2.0, 2.0, 2.0, 0.5],
        None,
        [],
        [-1.0],
    ]
    df = create_small_table(
        spark, "vector array<float>", [(vector,) for vector in vectors]
    ).coalesce(1)
    codes = [row[0] for row in df.select(hamming.sign_code("vector")).collect()]
    assert codes == [bytes([0b10000111, 0b10000000]), None, None, b"\0"]
