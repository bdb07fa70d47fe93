"""Edge case tests for column expressions."""

import pytest
from pyspark.sql.functions import col

from reelwise.functions.calendar import period_start, year_month
from reelwise.functions.lists import split_genres
from reelwise.functions.numbers import (
    any_number,
    decimal_text,
    plain_integer,
    signed_integer,
)
from reelwise.functions.vectors import dot, is_valid_vector, l2_normalize
from tests.support import assert_rows, create_df

NAN = float("nan")


def assert_column_function(spark, data_type, function, cases):
    inputs = create_df(
        spark, f"n int, x {data_type}", [(n, x) for n, (x, _) in enumerate(cases)]
    )
    results = inputs.select("n", function(col("x")))
    assert_rows(results, [(n, expected) for n, (_, expected) in enumerate(cases)])


def test_year_month_in_utc(spark):
    cases = [
        (1580515199, 202001),
        (1580515200, 202002),
        (0, 197001),
        (-1, 196912),
        (-62135596800, 101),
        (-62135596801, None),
        (253402300799, 999912),
        (253402300800, None),
        (2**63 - 1, None),
        (None, None),
    ]
    assert_column_function(spark, "bigint", year_month, cases)


def test_year_month_respects_time_zone_and_daylight_saving(spark):
    cases = [
        (1580515200 + 5 * 3600 - 1, 202001),
        (1580515200 + 5 * 3600, 202002),
        (1593561600 + 4 * 3600 - 1, 202006),
        (1593561600 + 4 * 3600, 202007),
        (253402300800, 999912),
        (-62135596800, None),
        (-(2**63), None),
    ]
    assert_column_function(
        spark, "bigint", lambda x: year_month(x, "America/New_York"), cases
    )


def test_period_start_floors_negative_timestamps(spark):
    assert_column_function(
        spark, "bigint", lambda x: period_start(x, 10), [(19, 10), (20, 20), (-1, -10)]
    )


def test_split_genres_drops_only_trailing_empty_items(spark):
    cases = [
        ("A||B||", ["A", "", "B"]),
        ("| a ", ["", " a "]),
        ("||", []),
        ("", []),
        (None, []),
    ]
    assert_column_function(spark, "string", split_genres, cases)


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            plain_integer,
            [("-07", -7), ("+7", None), ("7\n", None), ("9" * 19, None), ("", None)],
        ),
        (signed_integer, [("+07", 7), (" 7", None), ("7.0", None), ("٣", None)]),
        (
            any_number,
            [
                (" 1e2 ", 100.0),
                (".5", 0.5),
                ("NaN", NAN),
                ("4d", None),
                ("0x1p1", None),
            ],
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, parse, cases):
    assert_column_function(spark, "string", parse, cases)


def test_ratings_are_formatted_without_scientific_notation(spark):
    cases = [(4.0, "4.0"), (3.7, "3.7"), (-1e7, "-10000000.0"), (1.25e-5, "0.0000125")]
    assert_column_function(spark, "double", decimal_text, cases)


def test_valid_vector_requires_expected_length_and_finite_values(spark):
    arrays = [[1.0, 0.0], [1.0], [1.0, NAN], [1.0, None], [float("-inf"), 1.0], None]
    vectors = create_df(spark, "x array<double>", [(array,) for array in arrays])
    assert_rows(vectors.filter(is_valid_vector(col("x"), 2)), [([1.0, 0.0],)])


def test_dot_product_and_l2_normalize(spark):
    pairs = [
        ([3.0, 4.0], [4.0, 3.0]),
        ([0.0, 0.0], [1.0, 0.0]),
        ([1e-200, 0.0], [-1e200, 0.0]),
    ]
    vectors = create_df(
        spark, "a array<double>, b array<double>", [*pairs, (None, [1.0, NAN])]
    )
    results = vectors.select(dot("a", "b", 2), l2_normalize(col("a"))[0])
    assert_rows(results, [(24.0, 0.6), (0.0, None), (-1.0, 1.0), (None, None)])
