"""Tests for ALS against a NumPy reference implementation, and for the ALS training jobs."""

import hashlib
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from reelwise.defaults import REG_PARAM
from reelwise.operators.factors import FactorModel
from reelwise.plans import ingest_sql, training
from reelwise.plans.shared_sql import VALID_EVENTS_CTE, VECTORS_CTE
from reelwise.plans.training_sql import SPLIT_TRIPLES, TRIPLES
from reelwise.sources import scratch
from tests.support import (
    assert_rows,
    create_df,
    collect_rows,
    run_sql,
    collect_vectors,
    write_tables,
)

SCHEMA = "user_id bigint, movie_id bigint, rating double"
USER, MOVIE = 0, 1


def solve_side(triples, side, fixed_factors):
    """Solve a ridge regression for each user or movie, holding the other side's factors fixed."""
    observations = defaultdict(list)
    for triple in triples:
        if triple[1 - side] in fixed_factors:
            observations[triple[side]].append(
                [*fixed_factors[triple[1 - side]], triple[2]]
            )
    factors = {}
    for entity_id, rows in observations.items():
        x = np.array(rows)[:, :-1]
        y = np.array(rows)[:, -1]
        factors[entity_id] = np.linalg.solve(
            x.T @ x + REG_PARAM * len(y) * np.eye(x.shape[1]), x.T @ y
        )
    return factors


def run_reference_als(triples, users, iterations):
    history = []
    for iteration in range(1, iterations + 1):
        movies = solve_side(triples, MOVIE, users)
        users = solve_side(triples, USER, movies)
        train_rmse = rmse(triples, users, movies)
        squared_norms = sum(
            users[u] @ users[u] + movies[m] @ movies[m] for u, m, _ in triples
        )
        loss = train_rmse**2 * len(triples) + REG_PARAM * squared_norms
        history.append((iteration, len(triples), loss, train_rmse))
    return users, movies, history


def rmse(triples, users, movies):
    return float(
        np.sqrt(np.mean([(r - users[u] @ movies[m]) ** 2 for u, m, r in triples]))
    )


def assert_vectors(vectors, expected):
    actual = collect_vectors(vectors)
    assert actual.keys() == expected.keys() and vectors.count() == len(expected)
    for key, vector in expected.items():
        np.testing.assert_allclose(actual[key], vector, atol=1e-7)


def load_rating_triples(data_dir):
    return collect_rows(run_sql(TRIPLES, data_dir))


def load_valid_events(data_dir):
    sql = f"WITH {VALID_EVENTS_CTE} SELECT user_id, movie_id, rating FROM valid_events"
    return collect_rows(run_sql(sql, data_dir))


def load_input_vectors(data_dir, table):
    rows = collect_rows(run_sql(f"WITH {VECTORS_CTE} FROM {table}", data_dir))
    return {key: np.array(vector) for key, vector in rows}


@pytest.fixture(scope="module")
def planted():
    """Noisy rank-2 ratings. Two users rate every movie, and two movies are rated by everyone."""
    rng = np.random.default_rng(0)
    true_ratings = rng.uniform(0.5, 1.5, (400, 2)) @ rng.uniform(0.5, 1.5, (2, 300))
    rated_mask = rng.random(true_ratings.shape) < 0.06
    rated_mask[:2], rated_mask[:, :2] = True, True
    pairs = [*np.argwhere(rated_mask).tolist(), *[[0, 5]] * 50]
    return [
        (user, movie, true_ratings[user, movie] + rng.normal(0, 0.05))
        for user, movie in pairs
    ]


def test_load_ignores_partially_saved_model(spark, store):
    users = create_df(spark, "user_factors", [(1, [2.0])])
    FactorModel(users, create_df(spark, "movie_factors", [(5, [3.0])]), 1).save(
        store, "m"
    )
    store.replace("m_users", create_df(spark, "user_factors", [(1, [100.0])]))
    pairs = create_df(spark, "user_id bigint, movie_id bigint", [(1, 5), (1, 6)])
    assert_rows(FactorModel.load(store, "m").predict(pairs), [(1, 5, 6.0)])


def test_warm_start_matches_reference(spark, awkward_dir, store):
    initial_users = load_input_vectors(awkward_dir, "user_vectors")
    triples = [
        triple
        for triple in load_rating_triples(awkward_dir)
        if triple[USER] in initial_users
    ]
    users, movies, history = run_reference_als(triples, initial_users, 15)
    assert_rows(training.als_warm_start(spark, awkward_dir, store), history)
    model = FactorModel.load(store, training.WARM_MODEL)
    assert_vectors(model.users, users)
    assert_vectors(model.movies, movies)


def test_fold_in_users_matches_reference(spark, awkward_dir, nothing_is_small):
    events = load_valid_events(awkward_dir)
    active_users = {user for user, _, _ in events}
    triples = events + [
        triple
        for triple in load_rating_triples(awkward_dir)
        if triple[USER] in active_users
    ]
    expected = solve_side(
        triples, USER, load_input_vectors(awkward_dir, "movie_vectors")
    )
    assert_vectors(training.fold_in_users(spark, awkward_dir), expected)


def test_fold_in_movies_preserves_valid_vectors(spark, awkward_dir, store):
    existing = load_input_vectors(awkward_dir, "movie_vectors")
    triples = [
        t
        for t in load_rating_triples(awkward_dir) + load_valid_events(awkward_dir)
        if t[MOVIE] not in existing
    ]
    expected = solve_side(
        triples, MOVIE, load_input_vectors(awkward_dir, "user_vectors")
    )
    assert_vectors(training.fold_in_movies(spark, awkward_dir, store), expected)
    assert_vectors(
        store.read(training.EXTENDED_MOVIE_VECTORS), {**existing, **expected}
    )


def test_trained_model_fits_ratings_with_optimal_user_factors(spark, sample_dir):
    vectors = training.train_als(spark, sample_dir)
    triples = load_rating_triples(sample_dir)
    users, movies = (
        vectors.filter(col("side") == s).drop("side") for s in ("user", "movie")
    )
    assert_vectors(users, solve_side(triples, USER, collect_vectors(movies)))
    rating_std = np.std([rating for *_, rating in triples])
    assert (
        rmse(triples, collect_vectors(users), collect_vectors(movies)) < rating_std / 2
    )


def test_exported_movie_vectors_fit_ratings(spark, sample_dir, store):
    result = training.item_factors(spark, sample_dir, store)
    triples = load_rating_triples(sample_dir)
    assert_rows(store.read(training.MOVIE_VECTORS), collect_rows(result))
    assert_rows(
        result.drop("features"), Counter(movie for _, movie, _ in triples).items()
    )
    movies = collect_vectors(result)
    assert all(
        len(vector) == 25 and np.isfinite(vector).all() for vector in movies.values()
    )
    rating_std = np.std([rating for *_, rating in triples])
    assert rmse(triples, solve_side(triples, USER, movies), movies) < rating_std / 2


def test_evaluate_document_collection(spark, sample_dir, store):
    result = training.evaluate_document_collection(spark, sample_dir, store)
    documents = (
        row[1:4]
        for row in collect_rows(run_sql(ingest_sql.TRAINING_DOCUMENTS, sample_dir))
    )
    splits = {"train": [], "test": []}
    for user, movie, rating in (row for row in documents if None not in row):
        hash_fraction = (
            int(hashlib.md5(f"42:{user}:{movie}".encode()).hexdigest()[:8], 16) / 2**32
        )
        splits["train" if hash_fraction < 0.8 else "test"].append((user, movie, rating))
    model = FactorModel.load(store, training.HOLDOUT_MODEL)
    users = collect_vectors(model.users)
    movies = collect_vectors(model.movies)
    assert_vectors(model.users, solve_side(splits["train"], USER, movies))
    expected = [
        (
            u,
            m,
            split,
            rating,
            float(users[u] @ movies[m]) if u in users and m in movies else None,
        )
        for split, triples in splits.items()
        for u, m, rating in triples
    ]
    assert_rows(result, expected)

    scored = [
        (u, m, rating) for u, m, rating in splits["test"] if u in users and m in movies
    ]
    half_std = np.std([row[3] for row in expected]) / 2
    test_rmse = rmse(scored, users, movies)
    assert rmse(splits["train"], users, movies) < half_std < test_rmse
    assert test_rmse < np.sqrt(np.mean([rating**2 for *_, rating in scored]))
    report = store.read(training.HOLDOUT_ERROR)
    assert_rows(report.select("scored_rows", "rmse"), [(len(scored), test_rmse)])


def test_holdout_rmse_beats_mean_baseline(spark, sample_dir, store):
    report = training.holdout_rmse(spark, sample_dir, store)
    rows = collect_rows(run_sql(SPLIT_TRIPLES, sample_dir))
    train, test = (
        [row[:3] for row in rows if row[3] == split] for split in ("train", "test")
    )
    model = FactorModel.load(store, training.HOLDOUT_MODEL)
    users = collect_vectors(model.users)
    movies = collect_vectors(model.movies)
    assert_vectors(model.users, solve_side(train, USER, movies))
    assert movies.keys() == {movie for _, movie, _ in train}
    scored = [(u, m, r) for u, m, r in test if u in users and m in movies]
    expected_predictions = [
        (u, m, r, float(users[u] @ movies[m])) for u, m, r in scored
    ]
    assert_rows(store.read(training.TEST_RESULTS), expected_predictions)
    mean = np.mean([rating for *_, rating in train])
    baseline_rmse = float(
        np.sqrt(np.mean([(rating - mean) ** 2 for *_, rating in scored]))
    )
    test_rmse = rmse(scored, users, movies)
    assert_rows(
        report,
        [(len(train), len(scored), len(test) - len(scored), test_rmse, baseline_rmse)],
    )
    assert test_rmse < 0.8 * baseline_rmse


def test_tuning_marks_lowest_test_rmse_as_best(spark, sample_dir):
    trials = training.tune_als(spark, sample_dir).collect()
    assert [trial[:2] for trial in trials] == [
        (10, 0.01),
        (10, 0.1),
        (25, 0.01),
        (25, 0.1),
    ]
    assert [t for t in trials if t.is_best] == [min(trials, key=lambda t: t.test_rmse)]
    assert all(t.train_rmse < t.test_rmse < 0.8 * t.baseline_rmse for t in trials)


def test_tuning_cleans_up_vectors_after_scoring(spark, planted, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "data", {"ratings": [(*triple, 0) for triple in planted]}
    )
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    (trial,) = training.tune_als(
        spark, data_dir, ranks=(2,), penalties=(REG_PARAM,)
    ).collect()
    assert trial.test_rmse < trial.baseline_rmse / 2
    remaining_schemas = [
        pq.read_schema(file).names for file in (tmp_path / "shared").rglob("*.parquet")
    ]
    assert remaining_schemas and not any(
        "numbers" in columns for columns in remaining_schemas
    )


def test_saved_model_predicts_later_events(spark, sample_dir):
    rows = training.predict_events_saved_model(spark, sample_dir).collect()
    users, movies, ratings = zip(*load_rating_triples(sample_dir))
    users, movies, mean = set(users), set(movies), np.mean(ratings)
    assert len(rows) == len(load_valid_events(sample_dir))
    assert all(
        row.is_cold != (row.user_id in users and row.movie_id in movies) for row in rows
    )
    scored = np.array(
        [(row.observed, row.predicted) for row in rows if not row.is_cold]
    )
    assert np.linalg.norm(scored[:, 0] - scored[:, 1]) < 0.9 * np.linalg.norm(
        scored[:, 0] - mean
    )


def compute_pairs_above_threshold(movies):
    normalized = {
        movie: vector / np.linalg.norm(vector) for movie, vector in movies.items()
    }
    pairs = (
        (a, b, float(normalized[a] @ normalized[b]))
        for a in normalized
        for b in normalized
        if a != b
    )
    return [pair for pair in pairs if pair[2] > 0.6]


def test_learned_item_similarity_returns_nearest_neighbours(spark, sample_dir, store):
    result = training.learned_item_similarity(spark, sample_dir, store)
    cosines_by_movie = defaultdict(list)
    movies = collect_vectors(store.read(training.MOVIE_VECTORS))
    for movie, _, cosine in compute_pairs_above_threshold(movies):
        cosines_by_movie[movie].append(cosine)
    expected = [
        (movie, rank, cosine)
        for movie, cosines in cosines_by_movie.items()
        for rank, cosine in enumerate(sorted(cosines, reverse=True)[:10], start=1)
    ]
    assert_rows(result.drop("film_id"), expected)
    pairs = result.select("movie_id", "film_id").filter("movie_id <> film_id")
    assert pairs.distinct().count() == len(expected)

    ratings = defaultdict(dict)
    for user, movie, rating in load_rating_triples(sample_dir):
        ratings[movie][user] = rating

    def mean_abs_rating_diff(movie_pairs):
        rating_pairs = ((ratings[a], ratings[b]) for a, b in movie_pairs if a != b)
        return np.mean(
            [
                abs(a[user] - b[user])
                for a, b in rating_pairs
                for user in a.keys() & b.keys()
            ]
        )

    assert len(cosines_by_movie) > 0.8 * len(movies)
    random_pairs = np.random.default_rng(0).choice(list(movies), (5_000, 2))
    assert mean_abs_rating_diff(collect_rows(pairs)) < mean_abs_rating_diff(
        random_pairs
    )
