"""Read and write named collections of schemaless documents.

A field may be a number in one document and a string in the next. Every field is therefore read as
a VARIANT, which preserves each value's type, and the caller chooses which types to accept.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    concat,
    count,
    desc,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    map_from_arrays,
    map_keys,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, VariantType

from reelwise.functions.numbers import parse_decimal, plain_integer

OTHER_FIELDS = "other_fields"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def write_json_lines(lines: DataFrame, root: str, name: str) -> None:
    """Write a single column of JSON strings to a new collection."""
    lines.write.text(f"{root}/{name}")


def read_collection(
    spark: SparkSession,
    root: str,
    name: str,
    file_format: str = "json",
    options: Mapping[str, str] | None = None,
    expected: Sequence[str] = (),
    inferred_columns: int = 100,
) -> DataFrame:
    """Read a collection as VARIANT columns, inferring the fields from all its documents.

    Each ``expected`` field gets a column (all null if no document has it), as do the
    ``inferred_columns`` most frequent fields. All remaining fields go in the trailing map column
    ``OTHER_FIELDS``. Lines that are not exactly one JSON object are skipped.
    """
    lines, options = _read_json_lines(
        spark, f"{root}/{name}", file_format, options or {}
    )
    top_fields = (
        _count_documents_per_field(lines)
        .orderBy(desc("documents"), "field")
        .take(inferred_columns)
    )
    fields = list(dict.fromkeys([*expected, *(row.field for row in top_fields)]))
    documents = lines.withColumn(
        "document", from_json("value", "map<string, variant>", options)
    )
    columns = [
        *(_extract_field(field, options) for field in fields),
        _extract_other_fields(fields),
    ]
    return documents.select(*columns).toDF(
        *_deduplicate_column_names([*fields, OTHER_FIELDS])
    )


def profile_fields(
    spark: SparkSession,
    root: str,
    name: str,
    file_format: str = "json",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the documents containing each top-level field. Returns (field, documents)."""
    lines, _ = _read_json_lines(spark, f"{root}/{name}", file_format, options or {})
    return _count_documents_per_field(lines)


def text_field(name: str) -> Column:
    """Return the field's value if it is a string, otherwise null."""
    return when(schema_of_variant(name) == "STRING", col(name).try_cast("string"))


def integer_field(name: str) -> Column:
    """Cast the field to bigint if it is a 64-bit integer or its string form, otherwise null."""
    is_integer = schema_of_variant(name) == "BIGINT"
    number = when(is_integer, col(name).try_cast("bigint"))
    return number.otherwise(plain_integer(text_field(name)))


def number_field(name: str) -> Column:
    """Cast the field to double if it is a number or a plain decimal string, otherwise null."""
    is_number = schema_of_variant(name).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    number = when(is_number, col(name).try_cast("double"))
    return number.otherwise(parse_decimal(text_field(name)))


def _read_json_lines(
    spark: SparkSession, path: str, file_format: str, options: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the documents as JSON strings in a ``value`` column, and the options to parse them."""
    if file_format != "json":
        df = spark.read.load(path, file_format, **options)
        return df.select(to_json(struct("*")).alias("value")), {}
    options = {**_STRICT_JSON_OPTIONS, **options}
    return (
        spark.read.options(**options)
        .text(path)
        .filter(_is_single_json_object(options)),
        options,
    )


def _is_single_json_object(options: Mapping[str, str]) -> Column:
    """Check that a line contains exactly one JSON object.

    Spark's parser also unwraps arrays and ignores trailing content. To detect this, the line is
    parsed inside an array where a sentinel must be the next element. The sentinel is a hash of the
    line, so the line itself cannot contain it.
    """
    line = col("value")
    sentinel = F.hex(xxhash64(line))
    wrapped = concat(lit("["), line, lit(',{"end_of_line":"'), sentinel, lit('"}]'))
    objects = from_json(wrapped, "array<struct<end_of_line: string>>", options)
    return line.rlike(r"^\s*\{") & (get(objects, 1).end_of_line == sentinel)


def _extract_other_fields(fields: Sequence[str]) -> Column:
    document = col("document")
    other_keys = array_except(map_keys(document), lit(list(fields)))
    return map_from_arrays(
        other_keys, transform(other_keys, lambda field: document[field])
    )


def _extract_field(name: str, options: Mapping[str, str]) -> Column:
    """Extract a field, parsing it individually if the whole document failed to parse.

    That happens when any value cannot be read as a VARIANT, e.g. because it has a duplicate key.
    """
    document = col("document")
    field_schema = StructType().add(name, VariantType())
    fallback = from_json("value", field_schema, options)[name]
    return when(document.isNotNull(), document[name]).otherwise(fallback)


def _count_documents_per_field(lines: DataFrame) -> DataFrame:
    """Count the documents containing each top-level field.

    Spark's schema inference fails if even one document has a duplicate field or a field name that
    differs only in case.
    """
    occurrences = lines.select(
        explode(array_distinct(json_object_keys("value"))).alias("field")
    )
    return occurrences.groupBy("field").agg(count("*").alias("documents"))


def _deduplicate_column_names(fields: Iterable[str]) -> Iterator[str]:
    """Add a numeric suffix to repeated names, ignoring case as Spark column names do."""
    name_counts = Counter()
    for field in fields:
        name_counts[field.lower()] += 1
        yield (
            field
            if name_counts[field.lower()] == 1
            else f"{field}#{name_counts[field.lower()]}"
        )
