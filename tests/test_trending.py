"""Tests for trending rankings over a 24-hour sliding window of hourly counts per movie."""

from collections import Counter, defaultdict

import pytest

from reelwise import session
from reelwise.defaults import DAY, HOUR
from reelwise.operators.popularity import rank_trending_movies
from tests.support import assert_rows, create_df

HOURLY_SCHEMA = "hour_start bigint, movie_id bigint, rating_count bigint"
COUNTS = [
    (hour * HOUR, movie, 1 + hour * movie % 4)
    for hour in range(30)
    for movie in range(10)
]


def compute_charts(spark, counts, changed):
    return rank_trending_movies(
        create_df(spark, HOURLY_SCHEMA, counts),
        create_df(spark, HOURLY_SCHEMA, changed),
        k=3,
    )


def compute_expected_charts(counts, changed):
    def get_window_ends(hour):
        return [] if hour is None else range(hour + HOUR, hour + DAY + 1, HOUR)

    def sort_key(entry):
        movie, count = entry
        return -count, movie is not None, movie

    totals = defaultdict(Counter)
    for hour, movie, count in counts:
        for window_end in get_window_ends(hour):
            totals[window_end][movie] += count
    return [
        (window_end, rank, *entry)
        for window_end in {
            window_end for hour, _, _ in changed for window_end in get_window_ends(hour)
        }
        for rank, entry in enumerate(
            sorted(totals[window_end].items(), key=sort_key)[:3], start=1
        )
    ]


def test_counts_explode_after_repartitioning_for_output_size(
    spark, nothing_is_small, monkeypatch, capsys
):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 12)
    compute_charts(spark, COUNTS, COUNTS).explain()
    after_explode, before_explode = capsys.readouterr().out.split("Generate", 1)
    assert after_explode.count("Exchange") == 1
    assert after_explode.index("Exchange") < after_explode.rindex("WindowGroupLimit")
    assert f"{2 * len(COUNTS)}), REPARTITION_BY_NUM" in before_explode


@pytest.mark.parametrize("changed", [COUNTS, COUNTS[-1:], [(None, 1, 1)], []])
def test_rankings_handle_null_keys_duplicates_and_empty_batches(
    spark, nothing_is_small, changed
):
    counts = [
        *COUNTS,
        *COUNTS[:25],
        (None, 1, 500),
        (20 * HOUR, None, 60),
        (90 * HOUR, 2, 7),
    ]
    assert_rows(
        compute_charts(spark, counts, changed), compute_expected_charts(counts, changed)
    )
