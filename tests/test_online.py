"""Tests for online scoring against a hand-computed example."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, map_from_arrays, sequence

from reelwise.operators import skew
from reelwise.plans.scoring_sql import RANKINGS_BY_HISTORY
from tests.support import create_df

RATINGS = [(10, 5.0), (11, 4.0), (12, 3.0), (13, 2.0), (14, 1.0), (15, 4.5)]
SIMILARITIES = [
    *((30, similar_movie, 0.65) for similar_movie in (15, 20, 21, 22, 23)),
    (22, 10, 0.72),
    (20, 10, 0.8),
    (20, 11, 0.9),
    (20, 12, 0.75),
    (21, 12, 0.8),
    (21, 13, 0.9),
    (21, 14, 0.7),
    (23, 10, 0.65),
    (10, 23, 0.99),
    (15, 10, 0.9),
]


@pytest.fixture
def ratings(spark):
    return create_df(
        spark,
        "ratings",
        [(1, *movie_rating, -age) for age, movie_rating in enumerate(RATINGS)],
    )


def test_tile_count_scales_with_lookup_list_length(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(skew, "_LOOKUP_VALUES_PER_TILE", 1_000, raising=False)
    array_lookup = spark.range(100).select(
        "id", sequence(lit(1), lit(200)).alias("films")
    )
    map_lookup = array_lookup.select(
        "id", map_from_arrays("films", "films").alias("speaks_for")
    )
    assert skew._plan_grid(spark.range(10_000), array_lookup, map_lookup) == (20, 40)
