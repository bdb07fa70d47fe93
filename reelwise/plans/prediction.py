"""Prediction, top-k recommendation and evaluation jobs for the stored factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from reelwise.defaults import LIKE_THRESHOLD, NUM_RECOMMENDATIONS
from reelwise.operators import evaluation, popularity, recommend
from reelwise.operators.events import PAIR, accepted
from reelwise.operators.factors import FactorModel
from reelwise.operators.ranking import sort_with_salt
from reelwise.operators.ratings import to_training_triples
from reelwise.operators.skew import skew_join
from reelwise.plans.statistics import genre_membership
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import read_table, read_tables

__all__ = [
    "observed_vs_predicted",
    "predict_ratings",
    "prediction_error_quantiles",
    "ranking_quality",
    "recommend_for_users",
    "recommend_for_users_approx",
    "recommend_unseen",
    "rmse",
    "rmse_by_genre",
    "rmse_by_user_activity",
]


def load_input_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the factor model from the input tables, dropping invalid vectors."""
    return FactorModel.from_tables(
        *read_tables(spark, data_dir, "user_factors", "movie_factors")
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each distinct (user, movie) pair in the rating events.

    Returns (user_id, movie_id, predicted). Pairs with a missing factor vector are dropped.
    """
    pairs = read_table(spark, data_dir, "rating_events").select(*PAIR).distinct()
    return load_input_model(spark, data_dir).predict(pairs)


def observed_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each historical rating with its prediction, sorted by user.

    Returns (user_id, movie_id, observed, predicted), one row for each rating that has a prediction.
    """
    return sort_with_salt(
        _predict_input_ratings(spark, data_dir).withColumnRenamed("rating", "observed"),
        *PAIR
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error over all historical ratings.

    Returns one row: (scored_rows, unscored_rows, rmse). A rating is unscored if its user or movie
    vector is missing.
    """
    ratings = to_training_triples(read_table(spark, data_dir, "ratings"))
    return evaluation.overall_error(
        load_input_model(spark, data_dir).predict_all(ratings)
    )


def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and mean prediction error per genre.

    Returns (genre, scored_rows, rmse, mean_error). A positive mean error indicates that the model
    underpredicts ratings for the genre.
    """
    return evaluation.error_by_genre(
        _predict_input_ratings(spark, data_dir), genre_membership(spark, data_dir)
    )


def rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and count ratings with missing vectors per user activity band.

    Returns (band, user_count, no_user_rows, no_movie_rows, scored_rows, rmse). Band 10 holds the
    users with 10 to 99 ratings, and so on.
    """
    ratings = to_training_triples(read_table(spark, data_dir, "ratings"))
    return evaluation.error_by_activity(
        load_input_model(spark, data_dir).predict_all(ratings)
    )


def prediction_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the absolute prediction error per movie.

    Returns (movie_id, scored_rows, p50, p90, p99). Quantiles are observed values, not interpolated.
    """
    return evaluation.error_quantiles(_predict_input_ratings(spark, data_dir))


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top five movies by predicted rating, including already rated movies.

    Returns (user_id, rank, movie_id, score). The rankings are exact.
    """
    return recommend.for_users(load_input_model(spark, data_dir))


def recommend_for_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top five movies without scoring every (user, movie) pair.

    Returns (user_id, rank, movie_id, score). Scores are exact, and all but a few percent of the
    recommended movies are in the user's exact top five.
    """
    return recommend.for_users_approx(load_input_model(spark, data_dir))


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five catalogue movies that each user has not rated, with titles.

    Returns (user_id, rank, movie_id, title, score). The rankings are exact.
    """
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    model = load_input_model(spark, data_dir)
    catalogue_model = FactorModel(
        model.users, model.movies.join(movies, "movie_id", "semi"), model.rank
    )
    recs = materialize(recommend.for_users(catalogue_model, seen=ratings))
    recs_with_titles = skew_join(
        recs, movies.select("movie_id", "title"), ["movie_id"], like=recs
    )
    return recs_with_titles.select("user_id", "rank", "movie_id", "title", "score")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model's top five and a most-rated baseline against users' subsequent likes.

    A like is a valid event with a rating above 3. Returns (method, user_count, hit_count,
    precision_at_5, recall_at_5, mrr) over users with a factor vector and at least one like.
    """
    raw_events, ratings = read_tables(spark, data_dir, "rating_events", "ratings")
    model = load_input_model(spark, data_dir)
    likes = accepted(raw_events).filter(col("rating") > LIKE_THRESHOLD).select(*PAIR)
    known_user_likes = skew_join(
        likes, model.users.select("user_id"), ["user_id"], "left_semi", like=likes
    )
    ground_truth = materialize(known_user_likes.distinct())
    user_factors = model.users.join(
        ground_truth.select("user_id").distinct(), "user_id", "left_semi"
    )
    model_recs = recommend.for_users(
        FactorModel(user_factors, model.movies, model.rank)
    )
    baseline_recs = popularity.get_most_rated(ratings, NUM_RECOMMENDATIONS)
    reports = [
        evaluation.list_quality(ground_truth, recs).select(
            lit(method).alias("method"), "*"
        )
        for method, recs in (
            ("model", model_recs),
            ("popular", broadcast(baseline_recs)),
        )
    ]
    return DataFrame.unionByName(*reports)


def _predict_input_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input_model(spark, data_dir).predict(
        to_training_triples(read_table(spark, data_dir, "ratings"))
    )
