"""Intermediate tables in the cluster's shared checkpoint directory.

Data written here survives executor loss. Only the uniquely named directories created by this
module are ever deleted: at the latest when the enclosing ``scratch_scope`` exits, or on
application exit if there is no scope.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.files import Location

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors, and return its path."""
    scratch_dir = Location(spark, f"{shared_folder(spark)}/reelwise-{uuid4().hex}")
    scratch_dir.make_folder()
    scope = _scope.get()
    if scope is None:
        scratch_dir.remove_at_exit()
    else:
        scope.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so streams do not fill the disk."""
    created_dirs: list[Location] = []
    token = _scope.set(created_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in created_dirs:
            scratch_dir.remove()


class ScratchTable:
    """A temporary table in its own directory, for loops that delete each table after reading it."""

    def __init__(self, rows: DataFrame):
        self._folder = Location(
            rows.sparkSession, create_scratch_folder(rows.sparkSession)
        )
        self._schema = rows.schema
        self.append(rows)

    def append(self, rows: DataFrame) -> None:
        """Compute ``rows`` and append them to the table."""
        rows.write.mode("append").parquet(self._folder.path)

    def read(self) -> DataFrame:
        """Read the rows written so far."""
        return self._folder.spark.read.schema(self._schema).parquet(self._folder.path)

    def remove(self) -> None:
        """Delete the table's files. DataFrames returned by ``read`` can no longer be evaluated."""
        self._folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` and read them back, to truncate lineage and get accurate size statistics."""
    spark = spark or rows.sparkSession
    scratch_dir = create_scratch_folder(spark)
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)
