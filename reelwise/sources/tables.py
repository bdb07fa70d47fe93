"""Input table schemas and readers. Each table is a Parquet file or folder, ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "genre_labels": "genre string",
    "movie_tags": "user_id bigint, movie_id bigint, tag_text string, tagged_at bigint",
    "csv_lines": (
        "line_id bigint, dataset string, file_name string, line_no bigint, line_text string"
    ),
    "train_documents": "record_id bigint, json_text string",
    "rating_events": (
        "event_id bigint, user_id bigint, movie_id bigint, rating float, sent_at string, "
        "received_at bigint"
    ),
    "user_requests": "request_id bigint, user_id bigint, requested_at bigint",
    "list_writes": (
        "write_id bigint, user_id bigint, list_name string, packed string, written_at bigint"
    ),
    "movie_neighbours": "movie_id bigint, film_id bigint, similarity double",
    "movie_factors": "movie_id bigint, features array<double>",
    "user_factors": "user_id bigint, features array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_small_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from local rows and a DDL schema, via Arrow so Spark knows it is small."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
