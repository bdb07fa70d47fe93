"""Data quality reports on loaded tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from reelwise.sources.csv_files import column

_TYPE_NAMES = {"bigint": "integer", "double": "double", "string": "string"}


def column_counts(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and distinct count for each column."""

    def build_metrics(col: Column, data_type: str) -> list[Column]:
        return [
            count("*").alias("row_count"),
            count(col).alias("filled_count"),
            count_distinct(col).alias("distinct_count"),
        ]

    return _profile_columns(df, build_metrics)


def column_ranges(df: DataFrame) -> DataFrame:
    """Return each column's null count, plus min and max if numeric or max length if a string."""

    def build_metrics(col: Column, data_type: str) -> list[Column]:
        numeric_col, string_col = (
            (lit(None), col) if data_type == "string" else (col, lit(None))
        )
        return [
            count_if(col.isNull()).alias("null_count"),
            F.min(numeric_col.cast("double")).alias("min_value"),
            F.max(numeric_col.cast("double")).alias("max_value"),
            F.max(length(string_col)).alias("max_length"),
        ]

    return _profile_columns(df, build_metrics)


def _profile_columns(
    df: DataFrame, build_metrics: Callable[[Column, str], list[Column]]
) -> DataFrame:
    """Compute metrics for all columns in a single pass and return one row per column."""
    profiles = [
        struct(
            lit(position).alias("column_no"),
            lit(name).alias("column_name"),
            lit(_TYPE_NAMES[data_type]).alias("column_type"),
            *build_metrics(column(name), data_type),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*profiles).alias("reports")).select(inline("reports"))


def check_integrity(
    df: DataFrame, value_col: str, time_col: str, movies: DataFrame
) -> DataFrame:
    """Return one row of null, duplicate and unknown-movie counts for a (user, movie, value, time) table.

    The table is scanned once and aggregated by distinct row, then user-movie pair, then movie. Each
    step pre-aggregates before its shuffle, and the catalogue is joined at one row per movie.
    """
    row_count = F.col("row_count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count))

    distinct_rows = df.groupBy("user_id", "movie_id", value_col, time_col).agg(
        count("*").alias("row_count")
    )
    pairs = distinct_rows.groupBy("user_id", "movie_id").agg(
        F.sum(row_count).alias("row_count"),
        count_rows_where(isnull("user_id")).alias("null_users"),
        count_rows_where(isnull("movie_id")).alias("null_movies"),
        count_rows_where(isnull(value_col)).alias("null_values"),
        count_rows_where(isnull(time_col)).alias("null_times"),
        F.sum(row_count - 1).alias("surplus_copies"),
    )
    is_duplicate_pair = isnotnull("user_id") & isnotnull("movie_id") & (row_count > 1)
    pairs = pairs.withColumn("repeated_pairs", is_duplicate_pair.cast("int"))
    sum_exprs = [
        F.sum(name).alias(name) for name in pairs.drop("user_id", "movie_id").columns
    ]
    catalogue = movies.select("movie_id", lit(True).alias("listed"))
    unmatched_count = count_rows_where(isnotnull("movie_id") & isnull("listed"))
    return (
        pairs.groupBy("movie_id")
        .agg(*sum_exprs)
        .join(catalogue, "movie_id", "left")
        .agg(*sum_exprs, unmatched_count.alias("unlisted_rows"))
        .fillna(0)
        .select(
            "row_count",
            "null_users",
            "null_movies",
            "null_values",
            "null_times",
            "unlisted_rows",
            "surplus_copies",
            "repeated_pairs",
        )
    )
