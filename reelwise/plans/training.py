"""Jobs that train, evaluate and update factor models."""

import logging
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, max_by, when

from reelwise.defaults import EVALUATION_RANK, REG_PARAM, SEED, SERVING_RANK
from reelwise.operators import als, similarity
from reelwise.operators.als import MOVIE, USER, RatingMatrix
from reelwise.operators.evaluation import error, root_mean_square
from reelwise.operators.events import valid_once
from reelwise.operators.factors import FactorModel, filter_valid_vectors
from reelwise.operators.ranking import sort_with_salt
from reelwise.operators.ratings import is_training_row, split, to_training_triples
from reelwise.operators.skew import skew_join
from reelwise.plans.ingest import read_document_table
from reelwise.session import map_concurrently, run_concurrently
from reelwise.sources.scratch import materialize, scratch_scope
from reelwise.sources.store import TableStore
from reelwise.sources.tables import read_table, read_tables, create_small_table

__all__ = [
    "als_warm_start",
    "evaluate_document_collection",
    "evaluate_holdout",
    "fold_in_movies",
    "fold_in_users",
    "holdout_rmse",
    "item_factors",
    "learned_item_similarity",
    "predict_events_saved_model",
    "rating_triples",
    "split_ratings",
    "train_als",
    "tune_als",
]

TRAINING_TRIPLES = "training_triples"
TEST_RESULTS = "test_results"
SPLIT_SUMMARY = "split_summary"
HOLDOUT_ERROR = "holdout_error"
MOVIE_VECTORS = "movie_vectors"
EXTENDED_MOVIE_VECTORS = "extended_movie_vectors"
HOLDOUT_MODEL = "holdout_model"
SMALL_MODEL = "small_model"
SERVING_MODEL = "serving_model"
WARM_MODEL = "warm_model"

_TRIAL_SCHEMA = (
    "factor_rank int, penalty double, scored_rows bigint, train_rmse double, test_rmse double, "
    "baseline_rmse double, is_best boolean"
)


class _TrialResult(NamedTuple):
    rank: int
    penalty: float
    scored_rows: int
    train_rmse: float | None
    test_rmse: float | None
    baseline_rmse: float | None


def store_test_results(
    ratings: DataFrame, store: TableStore, seed: int = SEED
) -> DataFrame:
    """Train on 80% of the ratings, then store the holdout predictions and a split summary."""
    train_df, test_df = split(ratings)
    matrix, holdout_df = run_concurrently(
        ratings.sparkSession,
        lambda: RatingMatrix(train_df),
        lambda: materialize(test_df),
    )
    with matrix:
        model = matrix.fit(EVALUATION_RANK, seed=seed).model.save(store, HOLDOUT_MODEL)
    summary = holdout_df.agg(
        lit(matrix.rating_count).cast("bigint").alias("train_rows"),
        lit(matrix.mean_rating).cast("double").alias("train_mean"),
        count("*").alias("held_out_rows"),
    )
    store.replace(SPLIT_SUMMARY, summary)
    results = model.predict(holdout_df).withColumnRenamed("rating", "observed")
    return store.replace(TEST_RESULTS, sort_with_salt(results, USER, MOVIE))


def evaluate_stored_test_results(store: TableStore) -> DataFrame:
    """Return one row with the RMSE of the stored test results and of a mean-rating baseline."""
    results = store.read(TEST_RESULTS)
    summary = store.read(SPLIT_SUMMARY).first()
    observed = col("observed")
    return results.agg(
        lit(summary.train_rows).cast("bigint").alias("train_rows"),
        count("*").alias("scored_rows"),
        (summary.held_out_rows - count("*")).alias("dropped_rows"),
        root_mean_square(observed - col("predicted")).alias("rmse"),
        root_mean_square(observed - lit(summary.train_mean)).alias("baseline_rmse"),
    )


def rating_triples(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Store the (user, movie, rating) triples used for training.

    Returns (user_id, movie_id, rating) for every row that has both ids and a finite rating.
    """
    store = store or TableStore.temporary(spark)
    return store.replace(TRAINING_TRIPLES, _read_rating_triples(spark, data_dir))


def split_ratings(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Deterministically label about 80% of the ratings 'train' and the rest 'test'.

    Returns (user_id, movie_id, rating, side). All ratings for a user-movie pair share a split.
    """
    split_label = when(is_training_row(seed=seed), "train").otherwise("test")
    return _read_rating_triples(spark, data_dir).withColumn("side", split_label)


def train_als(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train the rank-10 model on all ratings, and store its user and movie vectors.

    Returns (side, entity_id, rating_count, features), where side is 'user' or 'movie'.
    """
    fit = als.train(_read_rating_triples(spark, data_dir), EVALUATION_RANK, seed=seed)
    model = fit.model.save(store or TableStore.temporary(spark), SMALL_MODEL)
    vectors = model.users.select(lit("user"), "*").union(
        model.movies.select(lit("movie"), "*")
    )
    return vectors.toDF("side", "entity_id", "rating_count", "features")


def item_factors(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train the rank-25 model on all ratings, and store one vector per movie.

    Returns (movie_id, rating_count, features) for every rated movie, even if not in the catalogue.
    """
    store = store or TableStore.temporary(spark)
    fit = als.train(_read_rating_triples(spark, data_dir), SERVING_RANK, seed=seed)
    return store.replace(MOVIE_VECTORS, fit.model.movies)


def learned_item_similarity(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Learn movie vectors from the ratings, and list each movie's ten most similar movies.

    Returns (movie_id, rank, film_id, similarity) for pairs with cosine similarity above 0.6.
    """
    return similarity.nearest(item_factors(spark, data_dir, store, seed))


def evaluate_holdout(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train on 80% of the ratings, and store observed and predicted ratings for the holdout set.

    Returns (user_id, movie_id, observed, predicted), stored sorted by user. Holdout ratings whose
    user or movie is absent from the training set cannot be predicted and are dropped.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return store_test_results(ratings, store or TableStore.temporary(spark), seed)


def evaluate_document_collection(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train on 80% of the ratings in the document collection, and test on the rest.

    Stores the same test results as ``evaluate_holdout``. Their RMSE is logged and stored as
    ``holdout_error``. Returns (user_id, movie_id, side, observed, predicted) for every valid
    document; the prediction is null if the user or movie is absent from the training set.
    """
    store = store or TableStore.temporary(spark)
    ratings = materialize(to_training_triples(read_document_table(spark, data_dir)))
    store_test_results(ratings, store, seed)
    metrics = store.replace(HOLDOUT_ERROR, evaluate_stored_test_results(store)).first()
    logging.getLogger(__name__).info(
        "RMSE of %s test rows: %s", metrics.scored_rows, metrics.rmse
    )
    split_label = when(is_training_row(), "train").otherwise("test").alias("side")
    scored = FactorModel.load(store, HOLDOUT_MODEL).predict_all(ratings)
    return scored.select(
        USER, MOVIE, split_label, col("rating").alias("observed"), "predicted"
    )


def holdout_rmse(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Compute the holdout RMSE of the rank-10 model and of a mean-rating baseline.

    Returns one row: (train_rows, scored_rows, dropped_rows, rmse, baseline_rmse).
    """
    store = store or TableStore.temporary(spark)
    evaluate_holdout(spark, data_dir, store, seed)
    return evaluate_stored_test_results(store)


def tune_als(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    ranks: tuple[int, ...] = (EVALUATION_RANK, SERVING_RANK),
    penalties: tuple[float, ...] = (REG_PARAM, 0.1),
) -> DataFrame:
    """Grid search ranks and regularization penalties on one holdout set, and flag the best.

    The training ratings are shuffled into blocks once and reused for all candidates. Each
    candidate's vectors are deleted from disk as soon as it is evaluated.

    Returns one row per candidate with its training and holdout RMSE.
    """
    train_df, holdout_df = split(read_table(spark, data_dir, "ratings"))
    holdout_df = materialize(holdout_df)

    @scratch_scope()
    def run_trial(params: tuple[int, float]) -> _TrialResult:
        rank, penalty = params
        fit = matrix.fit(rank, penalty=penalty, seed=seed)
        (train_rmse,) = fit.progress.agg(max_by("rmse", "iteration")).first()
        errors = [error(), col("rating") - lit(matrix.mean_rating)]
        scored_rows, test_rmse, baseline_rmse = (
            fit.model.predict(holdout_df)
            .agg(count("*"), *map(root_mean_square, errors))
            .first()
        )
        return _TrialResult(
            rank, penalty, scored_rows, train_rmse, test_rmse, baseline_rmse
        )

    with RatingMatrix(train_df) as matrix:
        trials = map_concurrently(spark, run_trial, sorted(product(ranks, penalties)))
    best = min(trials, key=lambda trial: trial.test_rmse or 0.0)
    return create_small_table(
        spark, _TRIAL_SCHEMA, [(*trial, trial is best) for trial in trials]
    )


def predict_events_saved_model(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train on historical ratings, save and reload the model, and score subsequent events.

    Returns (event_id, user_id, movie_id, observed, is_cold, predicted) per valid event. Cold-start
    events, whose user or movie is unknown to the model, have a null prediction.
    """
    store = store or TableStore.temporary(spark)
    als.train(
        _read_rating_triples(spark, data_dir), SERVING_RANK, seed=seed
    ).model.save(store, SERVING_MODEL)
    valid_events = valid_once(read_table(spark, data_dir, "rating_events"))
    scored = FactorModel.load(store, SERVING_MODEL).predict_all(valid_events)
    observed = col("rating").alias("observed")
    is_cold = isnull("predicted").alias("is_cold")
    return scored.select("event_id", USER, MOVIE, observed, is_cold, "predicted")


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vectors for users with new ratings, holding the stored movie vectors fixed.

    This serves new users without retraining. Each vector is the best fit to the user's history and
    valid events combined. Returns (user_id, rating_count, features).
    """
    raw_events, movie_vectors = read_tables(
        spark, data_dir, "rating_events", "movie_factors"
    )
    history = _read_rating_triples(spark, data_dir)
    new_ratings = to_training_triples(valid_once(raw_events))
    prior_ratings = skew_join(
        history, new_ratings.select(USER).distinct(), [USER], "left_semi", like=history
    )
    return als.fold_in(
        prior_ratings.unionByName(new_ratings),
        USER,
        filter_valid_vectors(movie_vectors),
    )


def fold_in_movies(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Fit missing vectors for rated movies, and upsert them into a stored copy of the vectors.

    This makes new movies recommendable without retraining. Invalid vectors are treated as missing.
    Returns the new (movie_id, rating_count, features) rows.
    """
    store = store or TableStore.temporary(spark)
    raw_events, user_vectors, movie_vectors = read_tables(
        spark, data_dir, "rating_events", "user_factors", "movie_factors"
    )
    ratings = _read_rating_triples(spark, data_dir).unionByName(
        to_training_triples(valid_once(raw_events))
    )
    unmatched_ratings = skew_join(
        ratings,
        filter_valid_vectors(movie_vectors).select(MOVIE),
        [MOVIE],
        "left_anti",
        like=ratings,
    )
    new_vectors = als.fold_in(
        unmatched_ratings, MOVIE, filter_valid_vectors(user_vectors)
    )
    store.replace(EXTENDED_MOVIE_VECTORS, movie_vectors, keys=[MOVIE])
    store.upsert(
        EXTENDED_MOVIE_VECTORS, new_vectors.select(movie_vectors.columns), [MOVIE]
    )
    return new_vectors


def als_warm_start(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Warm-start ALS from the stored user vectors, save the model and report per-iteration error.

    Only users with a stored vector are included. Returns (iteration, train_rows, loss, rmse); the
    loss includes the regularization term and never increases.
    """
    initial_vectors = filter_valid_vectors(read_table(spark, data_dir, "user_factors"))
    ratings = als.with_vector(
        _read_rating_triples(spark, data_dir), USER, initial_vectors
    )
    fit = als.train(ratings, SERVING_RANK, start=initial_vectors)
    fit.model.save(store or TableStore.temporary(spark), WARM_MODEL)
    return fit.progress.orderBy("iteration")


def _read_rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_training_triples(read_table(spark, data_dir, "ratings"))
