"""Tests for predictions from a model that is too large to broadcast."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reelwise.operators import skew
from reelwise.operators.factors import FactorModel
from tests.support import assert_rows, create_df

USERS = {user: [user / 7, 1.0] for user in range(40)}
MOVIES = {movie: [2.0, movie / 3] for movie in range(30)}


@pytest.fixture
def model(spark, nothing_is_small):
    users = create_df(spark, "user_factors", USERS.items())
    return FactorModel(users, create_df(spark, "movie_factors", MOVIES.items()), rank=2)


@pytest.fixture
def pairs():
    """Skewed user-movie pairs: a third are identical, and some ids are null or have no vector."""
    random_pairs = np.random.default_rng(0).integers(0, [44, 33], (4_000, 2)).tolist()
    return [*random_pairs, *[(7, 7)] * 2_000, (None, 1), (1, None), (None, None)]


@pytest.mark.parametrize("method", [FactorModel.predict, FactorModel.predict_all])
def test_no_shuffle_after_joining_vectors(spark, model, pairs, method, capsys):
    method(model, create_df(spark, "user_id bigint, movie_id bigint", pairs)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 3
    assert plan.rindex("Join") < plan.index("Exchange")


@pytest.mark.parametrize("id_type", ["int", "bigint"])
def test_tiled_join_scores_each_row_once(spark, model, pairs, id_type, monkeypatch):
    monkeypatch.setattr(skew, "_LOOKUP_ROWS_PER_TILE", 8)
    pairs_df = create_df(
        spark, f"user_id {id_type}, movie_id {id_type}", pairs
    ).repartition(16)
    scores = {
        (u, m): float(np.dot(x, y)) for u, x in USERS.items() for m, y in MOVIES.items()
    }
    expected = [(u, m, scores.get((u, m)), u in USERS) for u, m in pairs]
    predictions = model.predict_all(pairs_df)
    assert_rows(predictions, expected)
    assert_rows(
        model.predict(pairs_df), [row[:3] for row in expected if row[2] is not None]
    )
    max_partition_rows = (
        predictions.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < len(pairs) / 5
