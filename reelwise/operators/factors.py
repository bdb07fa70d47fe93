"""Matrix factorisation model that predicts a rating as the dot product of user and movie vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelwise.defaults import SERVING_RANK
from reelwise.functions.vectors import dot, is_valid_vector
from reelwise.operators.skew import grid_join
from reelwise.sources.store import TableStore


def filter_valid_vectors(vectors: DataFrame, rank: int = SERVING_RANK) -> DataFrame:
    """Keep rows whose ``features`` are ``rank`` finite values; treat other vectors as missing."""
    valid_vectors = vectors.filter(is_valid_vector(col("features"), rank))
    return valid_vectors.withColumn("features", col("features").cast("array<double>"))


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``users`` (user_id, features) and ``movies`` (movie_id, features), unique by id."""

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def from_tables(
        cls, users: DataFrame, movies: DataFrame, rank: int = SERVING_RANK
    ) -> "FactorModel":
        """Build a model from external factor tables, dropping invalid vectors.

        The id columns may also be named ``id``, as in the factors of Spark ML's ``ALSModel``.
        """
        users = filter_valid_vectors(users.withColumnRenamed("id", "user_id"), rank)
        return cls(
            users,
            filter_valid_vectors(movies.withColumnRenamed("id", "movie_id"), rank),
            rank,
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> "FactorModel":
        """Load the latest fully saved model under ``name``."""
        version = store.version(f"{name}_movies")
        movies = store.read(f"{name}_movies", version)
        user_version = store.version(f"{name}_users", version.marks["user_version"])
        return cls(
            store.read(f"{name}_users", user_version), movies, version.marks["rank"]
        )

    def save(self, store: TableStore, name: str) -> "FactorModel":
        """Write both factor tables and return the model reloaded from the store.

        The movie table pins the user table's version, so an interrupted save never mixes two fits.
        """
        store.replace(f"{name}_users", self.users)
        metadata = {
            "rank": self.rank,
            "user_version": store.version(f"{name}_users").number,
        }
        store.replace(f"{name}_movies", self.movies, metadata)
        return self.load(store, name)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add an unclipped ``predicted`` rating, dropping rows that lack a user or movie vector."""
        return self._with_vectors(pairs, "inner").select(*pairs.columns, "predicted")

    def predict_all(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` (null if either vector is missing) and ``knows_user`` to every row."""
        has_user_vector = col("user_vector").isNotNull().alias("knows_user")
        return self._with_vectors(pairs, "left").select(
            *pairs.columns, "predicted", has_user_vector
        )

    def _with_vectors(self, pairs: DataFrame, how: str) -> DataFrame:
        users = self.users.select("user_id", col("features").alias("user_vector"))
        movies = self.movies.select("movie_id", col("features").alias("movie_vector"))
        joined = grid_join(pairs, {"user_id": users, "movie_id": movies}, how)
        return joined.withColumn(
            "predicted", dot("user_vector", "movie_vector", self.rank)
        )
