"""Tests for genre matching, output ordering, and the error bounds of approximate statistics."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from reelwise.operators import heavy_hitters
from reelwise.plans import (
    prediction,
    prediction_sql,
    statistics,
    statistics_sql,
    streams,
)
from reelwise.sources.named_tables import create_scratch_namespace
from tests.support import assert_matches_sql, create_df, collect_rows, run_sql


def test_rating_counts_are_sorted_descending(spark, sample_dir):
    counts = [
        row.rating_count
        for row in statistics.rating_counts(spark, sample_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)
    monthly_counts = statistics.monthly_rating_counts(spark, sample_dir).collect()
    sort_keys = [(row.year_month or 0, row.rating_count) for row in monthly_counts]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_predictions_are_sorted_by_user(spark, sample_dir):
    users = [
        row.user_id
        for row in prediction.observed_vs_predicted(spark, sample_dir).collect()
    ]
    assert users == sorted(users)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_audience_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_rows(statistics.monthly_audience_approx(spark, data_dir))
    exact = collect_rows(run_sql(statistics_sql.EXACT_AUDIENCE, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        abs(a[3] - b[3]) <= max(2, 0.05 * b[3]) for a, b in zip(estimates, exact)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_error_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    errors = defaultdict(list)
    for row in run_sql(prediction_sql.OBSERVED_AND_PREDICTED, data_dir).to_pylist():
        errors[row["movie_id"]].append(abs(row["observed"] - row["predicted"]))
    rows = collect_rows(prediction.prediction_error_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (movie, len(e)) for movie, e in errors.items()
    )
    for movie, _, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            diffs = np.array(errors[movie]) - estimate
            assert np.abs(diffs).min() < 1e-9
            assert (
                np.mean(diffs <= 1e-9) >= quantile - 0.005
                and np.mean(diffs < -1e-9) <= quantile + 0.005
            )


def test_heavy_hitter_counters_respect_capacity_and_error_bound(spark):
    """Movie 0 is never the most rated in a single batch, but has the most ratings overall."""
    capacity = 10
    counters = []
    exact_counts = Counter()
    for batch in range(8):
        top_counts = {100 * batch + n: 21 for n in range(1, 5)}
        batch_counts = {0: 20, **top_counts, **dict.fromkeys(range(-39, 0), 1)}
        exact_counts.update(batch_counts)
        counts_df = create_df(
            spark,
            "movie_id bigint, count_estimate bigint",
            [*batch_counts.items(), *counters],
        )
        counters = heavy_hitters.merge_counts(counts_df, capacity).first().counters
        assert len(counters) <= capacity
    estimates = dict(counters)
    assert 0 in estimates
    for movie, count in exact_counts.items():
        assert (
            0
            <= count - estimates.get(movie, 0)
            <= exact_counts.total() / (capacity + 1)
        )


def test_popular_movies_approx_reports_only_heavy_hitters(spark, sample_dir):
    exact_counts = dict(collect_rows(run_sql(statistics_sql.RATING_COUNTS, sample_dir)))
    total = sum(exact_counts.values())
    reported = collect_rows(streams.popular_movies_approx(spark, sample_dir))
    assert {movie for movie, *_ in reported} >= {
        m for m, n in exact_counts.items() if n >= 0.005 * total
    }
    for movie, estimate, total_rows in reported:
        assert total_rows == total and exact_counts[movie] >= 0.004 * total
        assert abs(estimate - exact_counts[movie]) <= 0.001 * total


def test_rerun_overwrites_named_tables_regardless_of_format(
    spark, sample_dir, awkward_dir
):
    namespace = create_scratch_namespace(spark)
    statistics.named_table_statistics(
        spark, sample_dir, namespace, "orc", {"compression": "zlib"}
    )
    result = statistics.named_table_statistics(spark, awkward_dir, namespace, "json")
    assert_matches_sql(result, statistics_sql.COMBINED_STATISTICS, awkward_dir)
    genre_rankings = spark.sql(f"SELECT * FROM {namespace}.genre_top_k")
    assert_matches_sql(genre_rankings, statistics_sql.GENRE_CHARTS, awkward_dir)
