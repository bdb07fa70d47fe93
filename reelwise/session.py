"""Spark session setup and helpers for running independent Spark actions concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MAX_CONCURRENT_ACTIONS = 6
_ROWS_PER_TASK = 1_000_000


def start_session(app_name: str = "reelwise") -> SparkSession:
    """Get or create the CLI session. Master, memory and partitions come from the deployment.

    Streaming state retains every event id, so it is stored in RocksDB instead of on the heap.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle tasks needed to fully use the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Return the task count needed to sort or hash ``rows`` narrow rows with low task memory."""
    return max(get_parallelism(spark), math.ceil(rows / _ROWS_PER_TASK))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently, so straggler tasks overlap with other work."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
