"""Shared input normalization and batch processing helpers for document operators.

Documents have an integer ``doc_id`` and a ``text`` column. Operators select only the columns they
need, so extra input columns cannot cause name collisions. Null text is treated as empty, and
invalid UTF-8 bytes are replaced with U+FFFD.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from reelwise.llm.ragged import slice_by_weight
from reelwise.sources.scratch import materialize

Tool = TypeVar("Tool")

# Task memory usage is proportional to this block size, or to the longest text if that is larger.
BLOCK_BYTES = 2**21

# Maximum number of ids to broadcast (16 MB).
_MAX_BROADCAST_IDS = 2**21


def text_column() -> Column:
    """Return the document text as non-null, valid UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select the normalized (doc_id, text) columns for every row."""
    return docs.select(col("doc_id").cast("bigint"), text_column().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one (doc_id, text) row per id, for operators that reference documents by id.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is kept.
    Texts are shuffled only if duplicates exist.
    """
    valid_df = texts(docs).filter(col("doc_id").isNotNull())
    if not valid_df.groupBy("doc_id").count().filter(col("count") > 1).count():
        return valid_df
    return valid_df.groupBy("doc_id").agg(F.max("text").alias("text"))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs``, broadcasting small id sets to avoid a shuffle."""
    ids_df = materialize(excluded_docs.select("doc_id"))
    if ids_df.count() <= _MAX_BROADCAST_IDS:
        ids_df = F.broadcast(ids_df)
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], "left_anti")


def iter_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most ``max_bytes`` of text. A single text is never split."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + 1, max_bytes
        ):
            yield batch[row_slice]
        # Arrow's allocator would otherwise retain the worker's peak memory across tasks.
        pa.default_memory_pool().release_unused()


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF, one block at a time."""

    def process_batch(batch: pa.Array) -> pa.Array:
        record_batch = pa.record_batch({"text": batch})
        return pa.concat_arrays(
            [func(block["text"]) for block in iter_blocks([record_batch])]
        )

    return arrow_udf(process_batch, return_type)(text_column())


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that lazily calls ``factory`` and caches the result in each Python worker.

    ``factory`` is broadcast with its closure, which must be bounded in size. It runs once per
    worker, so caches in its result are reused across tasks. A replacement worker runs it again.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = cloudpickle.loads(cache["build"])()
        return cache["tool"]

    return get_resource
