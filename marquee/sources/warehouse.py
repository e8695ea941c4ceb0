"""Read and write operations for a directory of Parquet tables.

Each write operation is one or two ordinary Spark writes, and all except `append` are idempotent.
There are no transactions, so a table must have only one writer at a time.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from datetime import date
from functools import partial, wraps
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import Table
from marquee.session import alongside
from marquee.sources import segments
from marquee.sources.filesystem import StoragePath
from marquee.sources.scratch import Scratch, create_scratch_dir, staged
from marquee.sources.segments import SEGMENT

T = TypeVar("T")

_log = logging.getLogger(__name__)

# Values of a table's partition column: days, months or segment names.
PartitionValues = Collection[date | int | str]

# Placeholder series for rows that are assigned to new segments at write time.
_PLACEHOLDER_SERIES = "new"


def _get_partition_column(table: Table) -> str:
    return table.partition_by or SEGMENT


def collect_partition_values(df: DataFrame, column: str) -> set[date | int | str]:
    """Collect the distinct values of a partition column to the driver."""
    return {value for (value,) in df.select(column).distinct().collect()}


def job(change: Callable[..., T]) -> Callable[..., T]:
    """Decorate a function that modifies a warehouse so that crash recovery runs first."""

    @wraps(change)
    def wrapper(warehouse: Warehouse, *args: Any, **kwargs: Any) -> T:
        warehouse.recover()
        return change(warehouse, *args, **kwargs)

    return wrapper


class Warehouse:
    """Tables under one root, each stored at `<root>/<name>.parquet` as a directory or a file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        return StoragePath(self.spark, self.path(table)).exists()

    def is_same_place(self, other: Warehouse) -> bool:
        return (
            StoragePath(self.spark, self.root).uri
            == StoragePath(self.spark, other.root).uri
        )

    def read(
        self, table: Table, partitions: PartitionValues | None = None
    ) -> DataFrame:
        """Read the table with its declared types and column order, even if it is empty.

        Passing `partitions` acts as a filter, and also avoids listing files in other partitions.
        """
        return self._scan(table, partitions).select(*table.columns)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return self.read(table) if self.exists(table) else self.empty(table)

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a file stream. Overwritten partitions are delivered again."""
        reader = self.spark.readStream.schema(table.ddl_ending_in(table.partition_by))
        reader = reader.option("ignoreMissingFiles", True)
        stream_df = reader.parquet(
            self.path(table), recursiveFileLookup=not table.partition_by
        )
        return stream_df.select(*table.columns)

    def empty(self, table: Table) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
        )
        return self.spark.range(0, numPartitions=1).selectExpr(*null_exprs)

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register each table that exists as a temporary view with the same name."""
        for table in filter(self.exists, tables):
            self.read(table).createOrReplaceTempView(table.name)

    def folders(self, table: Table) -> dict[str, int]:
        """Map each partition value, as a string, to its directory's modification time."""
        prefix = f"{_get_partition_column(table)}="
        mtimes = StoragePath(self.spark, f"{self.path(table)}/{prefix}*").change_times()
        return {path.rpartition(prefix)[2]: mtime for path, mtime in mtimes.items()}

    def files(self, table: Table) -> DataFrame:
        """Return the `segment` and `length` in bytes of each of the table's data files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        segment = F.regexp_extract("path", f"/{SEGMENT}=([^/]+)/[^/]+$", 1).alias(
            SEGMENT
        )
        return reader.load(self.path(table)).select(segment, "length")

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table. If computing `df` fails, the table is left unchanged."""
        if not StoragePath(self.spark, self.path(table)).exists():
            self._write(table, self._with_folder(table, df), "overwrite")
        elif table.bucket_by or self._is_flat(table):
            with staged(df) as staged_df:
                self._write(table, self._with_folder(table, staged_df), "overwrite")
        else:
            self.recover(table.name)
            self._replace_folders(
                table, self._with_folder(table, df), self.folders(table)
            )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        self._before_change(table)
        self._write(table, self._with_folder(table, df), "append")

    def insert_new(
        self, table: Table, df: DataFrame, partitions: PartitionValues | None = None
    ) -> None:
        """Insert the rows whose key is not already in the table.

        If the caller knows which `partitions` the rows belong to, only those are scanned.
        """
        self._before_change(table)
        if self.exists(table):
            df = df.join(self.read(table, partitions), list(table.key), "left_anti")
        self.append(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, clear: PartitionValues = ()
    ) -> None:
        """Overwrite only the partitions present in `df`.

        Partitions listed in `clear` are overwritten even if `df` has no rows for them.
        """
        self._before_change(table)
        self._replace_folders(table, self._with_folder(table, df), clear)

    def merge(
        self, table: Table, df: DataFrame, on: Sequence[str] | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows that match on `on` (default: the table key).

        `on` must include the table's partition or bucket columns. Only partitions that may contain
        a match are scanned, and only those that do are rewritten. An updated row is written to the
        partition of the row it replaces, so a crash cannot leave both versions. New rows go into a
        partition already being rewritten if it has capacity, so daily merges add few files.
        """
        if not self.exists(table):
            self.append(table, df)
            return
        self._before_change(table)
        on = list(on or table.key)
        partition_col = _get_partition_column(table)
        with Scratch(self.spark) as scratch:
            source_df = scratch.save(self._with_folder(table, df))
            assigned_df, to_rewrite, to_clear = source_df, set(), set()
            if table.bucket_by:
                target_df = self._scan(
                    table,
                    segments.prune_segments(self.folders(table), source_df, table),
                )
                matches_by_key = target_df.join(source_df, on, "left_semi").groupBy(on)
                key_segments_df = scratch.save(
                    matches_by_key.agg(F.collect_set(partition_col).alias("homes"))
                )
                segment_positions = (
                    key_segments_df.select(F.posexplode("homes"))
                    .groupBy("col")
                    .min("pos")
                    .collect()
                )
                to_rewrite = {segment for segment, _ in segment_positions}
                to_clear = {
                    segment for segment, min_pos in segment_positions if min_pos > 0
                }
                target_segment = F.coalesce(F.get("homes", 0), partition_col)
                assigned_df = (
                    source_df.join(key_segments_df, on, "left")
                    .withColumn(partition_col, target_segment)
                    .drop("homes")
                )
            if table.updated:
                assigned_df = self._hosted(
                    table, assigned_df, to_rewrite, scratch.size()
                )
            else:
                to_rewrite |= collect_partition_values(assigned_df, partition_col)
            unchanged_df = self._scan(table, to_rewrite).join(
                source_df, on, "left_anti"
            )
            self._replace_folders(
                table, unchanged_df.unionByName(assigned_df), to_clear
            )

    def rewrite(self, table: Table, file_counts: dict[str, int]) -> None:
        """Rewrite each given segment into the given number of files, without changing its rows."""
        self._before_change(table)
        if not file_counts:
            return
        file_counts_df = self.spark.createDataFrame(
            file_counts.items(), f"{SEGMENT} string, files int"
        )
        df = self._scan(table, file_counts).join(file_counts_df, SEGMENT)
        repartitioned_df = df.repartition(
            SEGMENT, F.pmod(F.xxhash64(*table.key), "files")
        ).drop("files")
        self._save(table, repartitioned_df, "overwrite", only_touched=True)

    def recover(self, name: str = "*") -> None:
        """Finish partition overwrites that crashed between the delete and the move from staging.

        The staged rows are invisible until then, so this must run before a job's first read.
        """
        staging_glob = StoragePath(
            self.spark, f"{self.root}/{name}.parquet/.spark-staging-*/*=*"
        )
        for staged_path, _ in sorted(
            staging_glob.change_times().items(), key=lambda item: -item[1]
        ):
            table_path, _, partition_dir = staged_path.rsplit("/", 2)
            target_path = StoragePath(self.spark, f"{table_path}/{partition_dir}")
            if not target_path.exists():
                _log.warning("finishing the interrupted swap of %s", staged_path)
                StoragePath(self.spark, staged_path).move_to(target_path)

    def _before_change(self, table: Table) -> None:
        """Validate the layout and run recovery before any write that depends on existing rows."""
        if (table.partition_by or table.bucket_by) and self._is_flat(table):
            raise ValueError(
                f"{self.path(table)} lacks its folders; import it before changing it"
            )
        self.recover(table.name)

    def _is_flat(self, table: Table) -> bool:
        """Return whether the data is stored without partition directories, as in a database export."""
        return StoragePath(self.spark, self.path(table)).holds_data_files()

    def _stored_folders(self, table: Table, values: PartitionValues) -> dict[str, str]:
        paths = {
            str(v): f"{self.path(table)}/{_get_partition_column(table)}={v}"
            for v in values
        }
        return {
            v: path
            for v, path in paths.items()
            if StoragePath(self.spark, path).exists()
        }

    def _scan(self, table: Table, partitions: PartitionValues | None) -> DataFrame:
        schema = table.ddl if table.partition_by else f"{table.ddl}, {SEGMENT} string"
        reader = self.spark.read.schema(schema)
        path = self.path(table)
        if partitions is None:
            return reader.parquet(path)
        if self._is_flat(table) or not self.exists(table):
            return reader.parquet(path).filter(
                F.col(table.partition_by).isin(list(partitions))
            )
        partition_paths = self._stored_folders(table, partitions).values()
        if not partition_paths:
            return self._with_folder(table, self.empty(table))
        return reader.option("basePath", path).parquet(*partition_paths)

    def _open_series(self, table: Table) -> str:
        """Return the series for new rows. Appends roll over once segments reach the target size."""
        if table.updated:
            return _PLACEHOLDER_SERIES
        existing_segments = Warehouse.folders(self, table) if table.bucket_by else ()
        if not existing_segments:
            return "0"
        series, latest_segment = max(
            (int(segments.get_series(segment)), segment)
            for segment in existing_segments
        )
        size = StoragePath(
            self.spark, f"{self.path(table)}/{SEGMENT}={latest_segment}"
        ).size()
        return str(series + (size >= segments.FILE_BYTES))

    def _with_folder(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema, adding the segment column if the table uses segments."""
        typed_df = df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in table.fields)
        )
        if table.partition_by:
            return typed_df
        return segments.assign_segments(typed_df, table, self._open_series(table))

    def _hosted(
        self,
        table: Table,
        df: DataFrame,
        candidate_segments: PartitionValues,
        new_bytes: int,
    ) -> DataFrame:
        """Move rows with a placeholder segment into candidate segments that have capacity."""
        paths = self._stored_folders(table, candidate_segments)
        sizes = {
            segment: StoragePath(self.spark, path).size()
            for segment, path in paths.items()
        }
        segment_by_bucket = segments.find_segments_with_capacity(sizes, new_bytes)
        replacements = {
            f"{bucket}-{_PLACEHOLDER_SERIES}": segment
            for bucket, segment in segment_by_bucket.items()
        }
        return df.replace(replacements, subset=SEGMENT) if replacements else df

    def _replace_folders(
        self, table: Table, df: DataFrame, clear: PartitionValues
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `clear`."""
        partition_col = _get_partition_column(table)
        paths_to_clear = self._stored_folders(table, clear)
        try:
            written_partitions = (
                collect_partition_values(df.persist(), partition_col)
                if paths_to_clear
                else set()
            )
            self._write(table, df, "overwrite", only_touched=True)
        finally:
            df.unpersist()
        for value in paths_to_clear.keys() - map(str, written_partitions):
            self.empty(table).drop(partition_col).write.parquet(
                paths_to_clear[value], mode="overwrite"
            )

    def _write(
        self, table: Table, df: DataFrame, mode: str, only_touched: bool = False
    ) -> None:
        """Write `df`. With `only_touched`, old partitions remain until the new ones are complete."""
        if table.partition_by or table.bucket_by:
            # Rebalance so that small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", _get_partition_column(table))
        if table.updated:
            unique_series = F.format_string(
                f"{uuid.uuid4().hex[:12]}-%d", F.spark_partition_id()
            )
            df = df.withColumn(
                SEGMENT, F.replace(SEGMENT, F.lit(_PLACEHOLDER_SERIES), unique_series)
            )
        self._save(table, df, mode, only_touched)

    def _save(self, table: Table, df: DataFrame, mode: str, only_touched: bool) -> None:
        partition_col = _get_partition_column(table)
        start_time = time.monotonic()
        df = df.sortWithinPartitions(partition_col, *table.key)
        if mode == "append" and self._is_flat(table):
            df, partition_col = df.drop(partition_col), None
        overwrite_mode = "dynamic" if only_touched else "static"
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path(table), mode=mode, partitionBy=partition_col)
        action = "folder swap" if only_touched else mode
        _log.info(
            "%s: %s took %.1f s",
            self.path(table),
            action,
            time.monotonic() - start_time,
        )


class WorkingCopy(Warehouse):
    """A copy-on-write view of a warehouse, for dry runs of jobs.

    Tables are read from the origin and copied only when a job first modifies them.
    The origin is never written to.
    """

    def __init__(self, spark: SparkSession, origin: str, root: str | None = None):
        super().__init__(spark, root or create_scratch_dir(spark))
        self.origin = Warehouse(spark, origin)
        self._copying: dict[Table, Future] = {}

    @contextmanager
    def copying_ahead(self, *tables: Table) -> Iterator[WorkingCopy]:
        """Copy tables in the background while the `with` block prepares changes to them."""
        with alongside(
            self.spark, *(partial(self._copy, table) for table in tables)
        ) as futures:
            self._copying.update(zip(tables, futures))
            yield self

    def exists(self, table: Table) -> bool:
        return self._is_own(table) or self.origin.exists(table)

    def read(
        self, table: Table, partitions: PartitionValues | None = None
    ) -> DataFrame:
        return (super() if self._is_own(table) else self.origin).read(table, partitions)

    def stream(self, table: Table) -> DataFrame:
        return (super() if self._is_own(table) else self.origin).stream(table)

    def folders(self, table: Table) -> dict[str, int]:
        return (super() if self._is_own(table) else self.origin).folders(table)

    def files(self, table: Table) -> DataFrame:
        self._before_change(table)
        return super().files(table)

    def _is_own(self, table: Table) -> bool:
        return table not in self._copying and super().exists(table)

    def _copy(self, table: Table) -> None:
        if not super().exists(table) and self.origin.exists(table):
            self.overwrite(table, self.origin.read(table))

    def _before_change(self, table: Table) -> None:
        if table in self._copying:
            self._copying[table].result()
            del self._copying[table]
        self._copy(table)
        super()._before_change(table)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that lasts until the application ends."""
    return Warehouse(spark, create_scratch_dir(spark))
