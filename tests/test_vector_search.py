"""Test exact and approximate similarity and top-k search against brute-force results."""

from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from reelwise.operators import similarity, tiles
from reelwise.operators.factors import FactorModel
from reelwise.plans import prediction, prediction_sql
from tests.support import assert_rows, create_df, collect_rows, run_sql


def table(spark, name, matrix):
    return create_df(spark, name, enumerate(np.asarray(matrix, float).tolist()))


def build_model(spark, user_factors, movie_factors):
    factor_dfs = table(spark, "user_factors", user_factors), table(
        spark, "movie_factors", movie_factors
    )
    return FactorModel(*factor_dfs, rank=len(user_factors[0]))


def compute_expected_pairs(vectors):
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)
    cosines = unit_vectors @ unit_vectors.T
    return [
        (a, b, float(cosines[a, b]))
        for a, b in np.argwhere(cosines > 0.6).tolist()
        if a != b
    ]


def compute_expected_top_k(user_factors, movie_factors, k, seen=()):
    scores = sum(np.outer(x, y) for x, y in zip(user_factors.T, movie_factors.T))
    for user_id, movie_id in seen:
        scores[user_id, movie_id] = -np.inf
    return [
        (user_id, rank, int(movie_id), float(user_scores[movie_id]))
        for user_id, user_scores in enumerate(scores)
        for rank, movie_id in enumerate(
            np.argsort(-user_scores, kind="stable")[:k], start=1
        )
        if user_scores[movie_id] > -np.inf
    ]


def generate_skewed_vectors(count, rank, seed):
    """Generate random vectors where a third are identical and one is the zero vector."""
    vectors = np.random.default_rng(seed).normal(size=(count, rank))
    vectors[::3], vectors[1] = 2 * vectors[0], 0
    return vectors


def test_stored_pairs_use_fewer_bytes_per_row_than_a_double(spark, store):
    vectors = np.random.default_rng(0).normal(1.5, 1, (500, 25))
    stored_df = store.replace(
        "pairs",
        similarity.compute_exact_similarities(table(spark, "movie_factors", vectors)),
    )
    expected = compute_expected_pairs(vectors)
    assert_rows(stored_df, expected)
    total_bytes = sum(
        file.stat().st_size for file in Path(store.root).rglob("*.parquet")
    )
    assert total_bytes < 6.5 * len(expected)


def test_similarity_threshold_is_exclusive_and_scale_invariant(spark):
    vectors = [[1, 0], [3, 4], [4e200, 3e200], [0, 0], [-1e-200, 0]]
    expected = [(0, 2, 0.8), (2, 0, 0.8), (1, 2, 0.96), (2, 1, 0.96)]
    assert_rows(
        similarity.compute_exact_similarities(table(spark, "movie_factors", vectors)),
        expected,
    )


@pytest.mark.parametrize("block_size", [50, 20_000])
def test_exact_similarities_match_brute_force(spark, block_size):
    vectors = generate_skewed_vectors(700, 8, seed=1)
    actual_df = similarity.compute_exact_similarities(
        table(spark, "movie_factors", vectors), block_size=block_size
    )
    assert_rows(actual_df, compute_expected_pairs(vectors))


@pytest.fixture
def share_of_tiles(monkeypatch):
    """Record the fraction of block pairs compared in each exact similarity computation."""
    original_pairs_between = tiles.pairs_between
    fractions = []

    def spy_pairs_between(replicated_df, *args):
        block_pairs = replicated_df.select("block", "other").distinct().collect()
        fractions.append(
            len(block_pairs) / len({row.block for row in block_pairs}) ** 2
        )
        return original_pairs_between(replicated_df, *args)

    monkeypatch.setattr(tiles, "pairs_between", spy_pairs_between)
    return fractions


def test_tiles_between_distant_clusters_are_skipped(spark, share_of_tiles):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(12, 25)).repeat(60, axis=0) + rng.normal(
        0, 0.15, (720, 25)
    )
    actual_df = similarity.compute_exact_similarities(
        table(spark, "movie_factors", vectors), block_size=40
    )
    assert_rows(actual_df, compute_expected_pairs(vectors))
    assert share_of_tiles[0] < 0.35


def test_similarities_for_movies_skip_pairs_without_a_target_movie(
    spark, share_of_tiles
):
    vectors = generate_skewed_vectors(400, 6, seed=12)
    target_ids = {1, 3, 10, 11, 999}
    movies_df = create_df(spark, "movie_id bigint", zip([*target_ids, 3, None]))
    actual_df = similarity.compute_similarities_for_movies(
        table(spark, "movie_factors", vectors), movies_df, block_size=60
    )
    assert_rows(
        actual_df,
        [
            pair
            for pair in compute_expected_pairs(vectors)
            if target_ids & set(pair[:2])
        ],
    )
    assert share_of_tiles[0] < 0.35


@pytest.mark.parametrize("block_size", [50, 20_000])
def test_shared_neighbours_match_brute_force(spark, block_size):
    vectors = generate_skewed_vectors(300, 6, seed=19)
    pairs = compute_expected_pairs(vectors)
    stored_pairs = {(a, b): cosine for a, b, cosine in pairs if cosine > 0.8}
    partner_pairs = np.random.default_rng(20).integers(0, 310, (900, 2)).tolist()
    partner_pairs += [(3, 6), (3, 6), (5, 5), (None, 3), (3, None)]
    partners_by_movie = {
        movie_id: {b for a, b in partner_pairs if a == movie_id}
        for movie_id in range(300)
    }
    actual_df = similarity.add_shared_neighbours(
        create_df(
            spark,
            "movie_neighbours",
            [(*pair, cosine) for pair, cosine in stored_pairs.items()],
        ),
        table(spark, "movie_factors", vectors),
        create_df(spark, "movie_id int, partner_id int", partner_pairs),
        block_size=block_size,
    )
    expected = [
        (a, b, cosine)
        for a, b, cosine in pairs
        if (a, b) in stored_pairs
        or any((b, partner_id) in stored_pairs for partner_id in partners_by_movie[a])
    ]
    assert len(stored_pairs) < len(expected) < len(pairs)
    assert_rows(actual_df, expected)


def test_shared_neighbour_threshold_is_exclusive_and_scale_invariant(spark):
    factors_df = table(spark, "movie_factors", [[1, 0], [3, 4], [4e200, 3e200], [0, 0]])
    neighbour_rows = [(movie_id, 9, 0.9) for movie_id in range(5)]
    partners_df = create_df(
        spark, "movie_id bigint, partner_id bigint", [(0, 9), (3, 9), (4, 9)]
    )
    stored_df = create_df(spark, "movie_neighbours", neighbour_rows)
    assert_rows(
        similarity.add_shared_neighbours(stored_df, factors_df, partners_df),
        [*neighbour_rows, (0, 2, 0.8)],
    )


def test_count_neighbour_changes_shuffles_only_old_pairs_and_candidate_matches(
    spark, nothing_is_small, monkeypatch
):
    schema = "movie_id bigint, film_id bigint"
    shuffle_row_counts = []
    old_df = create_df(
        spark, schema, [(0, 1), (0, 1), (0, 999), (1, 0), (500, 2), (500, 2), (None, 3)]
    )
    new_df = create_df(
        spark, schema, [(a, b) for a in range(60) for b in range(60) if a != b]
    )
    monkeypatch.setattr(
        similarity,
        "tasks_for",
        lambda spark, rows: shuffle_row_counts.append(rows) or 3,
    )
    expected = [(0, 58, 1, 1), (1, 58, 0, 1), (500, 0, 1, 0), (None, 0, 1, 0)]
    assert_rows(
        similarity.count_neighbour_changes(old_df, new_df),
        expected + [(a, 59, 0, 0) for a in range(2, 60)],
    )
    assert shuffle_row_counts == [7 + 2]


@pytest.mark.parametrize("block_size", [60, 20_000])
def test_nearest_neighbours_match_brute_force(spark, block_size):
    vectors = np.random.default_rng(10).normal(size=(300, 5))
    pairs_by_movie = groupby(
        sorted(compute_expected_pairs(vectors), key=lambda p: (p[0], -p[2])),
        itemgetter(0),
    )
    expected = [
        (movie_id, rank, neighbour_id, cosine)
        for _, pairs in pairs_by_movie
        for rank, (movie_id, neighbour_id, cosine) in zip((1, 2, 3), pairs)
    ]
    actual_df = similarity.nearest(
        table(spark, "movie_factors", vectors), 3, block_size=block_size
    )
    assert_rows(actual_df, expected)


def assert_pair_recall(actual, expected):
    actual, expected_cosines = collect_rows(actual), {
        (a, b): cosine for a, b, cosine in expected
    }
    pairs = {(a, b) for a, b, _ in actual}
    assert len(pairs) == len(actual) and pairs == {(b, a) for a, b in pairs}
    assert all(
        cosine == pytest.approx(expected_cosines[a, b]) for a, b, cosine in actual
    )
    for low, high, min_recall in [(0.6, 0.7, 0.8), (0.7, 0.99, 0.93)]:
        assert (
            np.mean(
                [
                    pair in pairs
                    for pair, cosine in expected_cosines.items()
                    if low < cosine <= high
                ]
            )
            > min_recall
        )


def test_lsh_has_high_recall_and_no_duplicates_with_skewed_buckets(
    spark, nothing_is_small
):
    vectors = generate_skewed_vectors(600, 12, seed=4)
    actual_df = similarity.compute_lsh_similarities(
        table(spark, "movie_factors", vectors), rank=12, block_size=60
    )
    assert_pair_recall(actual_df, compute_expected_pairs(vectors))


def assert_top_k_recall(actual, expected):
    actual = collect_rows(actual)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len({(user_id, movie_id) for user_id, _, movie_id, _ in actual}) == len(
        actual
    )
    cutoff_scores = {user_id: score for user_id, _, _, score in expected}
    assert (
        np.mean(
            [score >= cutoff_scores[user_id] - 1e-9 for user_id, _, _, score in actual]
        )
        > 0.93
    )


def test_approx_recommendations_have_high_recall_on_sample_data(spark, sample_dir):
    expected = collect_rows(run_sql(prediction_sql.TOP_MOVIES, sample_dir))
    assert_top_k_recall(
        prediction.recommend_for_users_approx(spark, sample_dir), expected
    )
