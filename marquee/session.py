"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are aggregated per country and day, which far exceeds the default of 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Keep streaming state on disk so it does not have to fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One daily run or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "marquee") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The deployment sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def alongside(
    spark: SparkSession, *actions: Callable[[], T]
) -> Iterator[list[Future[T]]]:
    """Run actions concurrently with the `with` block, so stragglers don't leave the cluster idle.

    Neither the actions nor the block may read a table that another of them writes. On exit, this
    waits for all actions to finish and then raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run actions concurrently and return their results in order. See `alongside` for caveats."""
    with alongside(spark, *actions) as futures:
        return [future.result() for future in futures]
