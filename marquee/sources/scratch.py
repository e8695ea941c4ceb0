"""Scratch space in the shared folder that `spark.checkpoint.dir` names.

Intermediate results are written there as Parquet tables. They survive the loss of any executor,
no longer depend on the tables they came from, and have a known size, from which Spark decides
whether a join may broadcast them. Only folders made here, under a fresh name, are ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.filesystem import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to the temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _generate_scratch_path(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/marquee-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application exits, and return its path."""
    scratch_dir = _generate_scratch_path(spark)
    path = StoragePath(spark, scratch_dir)
    path.make_folder()
    path.remove_at_exit()
    return scratch_dir


def _write_and_read(rows: DataFrame, path: str, partition_by: str | None) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized.select(*rows.columns) if partition_by else materialized


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame and keep its files until the application exits."""
    return _write_and_read(rows, f"{create_scratch_dir(rows.sparkSession)}/rows", None)


class Scratch:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _generate_scratch_path(spark)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        StoragePath(self._spark, self._folder).remove()

    def new_folder(self) -> str:
        """Return a unique subdirectory path without creating it."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def size(self) -> int:
        """Return the total size of the saved data in bytes."""
        return StoragePath(self._spark, self._folder).size()

    def save(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write the rows to Parquet and return a DataFrame that reads them back."""
        return _write_and_read(rows, self.new_folder(), partition_by)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly materialize a DataFrame for the duration of a `with` block."""
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.save(rows)
