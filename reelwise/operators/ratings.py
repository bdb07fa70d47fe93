"""Common views of the rating history (user_id, movie_id, rating, rated_at), shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    conv,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    md5,
    substring,
)

from reelwise.defaults import NUM_RECENT_RATINGS, SEED, TRAIN_FRACTION
from reelwise.functions.numbers import is_finite
from reelwise.operators.ranking import top_k
from reelwise.operators.skew import skew_join
from reelwise.session import tasks_for


def filter_non_null_ids(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null user_id and movie_id."""
    return ratings.filter(isnotnull("user_id") & isnotnull("movie_id"))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating, including duplicates and outliers."""
    return filter_non_null_ids(ratings).filter(is_finite("rating"))


def to_training_triples(ratings: DataFrame) -> DataFrame:
    """Return valid ratings as (user_id, movie_id, rating) triples for training."""
    return filter_valid_ratings(ratings).select("user_id", "movie_id", "rating")


def is_training_row(train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Return a predicate that is true for training rows and false for held-out rows.

    The split hashes the user and movie ids, so it is stable under repartitioning, and duplicate
    ratings of a user-movie pair cannot leak from the training set into the test set.
    """
    digest = md5(concat_ws(":", lit(seed), "user_id", "movie_id"))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32 < train_fraction


def split(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split valid ratings into training and held-out triples."""
    triples = to_training_triples(ratings)
    is_train = is_training_row(train_fraction, seed)
    return triples.filter(is_train), triples.filter(~is_train)


def get_latest_ratings(ratings: DataFrame, k: int = NUM_RECENT_RATINGS) -> DataFrame:
    """Return each user's ``k`` latest valid ratings, ranked from 1. Null timestamps sort last."""
    order_by = [desc_nulls_last("rated_at"), "movie_id", desc("rating")]
    ranked = top_k(filter_valid_ratings(ratings), ["user_id"], order_by, k)
    return ranked.select("user_id", "rank", "movie_id", "rating", "rated_at")


def get_rated_pairs(ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Return distinct (user_id, movie_id) pairs with any rating, optionally limited to ``users``."""
    pairs = filter_non_null_ids(ratings).select("user_id", "movie_id")
    if users is not None:
        target_users = users.select("user_id").distinct()
        num_partitions = tasks_for(ratings.sparkSession, ratings.count())
        # Use an inner join: Spark would push a semi join below the shuffle that sets parallelism.
        pairs = skew_join(
            pairs, target_users, ["user_id"], like=pairs, tasks=num_partitions
        )
    return pairs.distinct()
