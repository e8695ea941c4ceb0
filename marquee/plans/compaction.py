"""Compaction of the small files that daily appends create in the insert-only tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.audits.inventory import table_totals
from marquee.operators.columns import union_all
from marquee.schema import CREW, MOVIE, MOVIE_CAST, PRODUCTION_COMPANY, Table
from marquee.session import run_concurrently
from marquee.sources.segments import FILE_BYTES, SEGMENT
from marquee.sources.warehouse import Warehouse, job, create_scratch_warehouse

INSERT_ONLY_TABLES = (MOVIE, PRODUCTION_COMPANY, MOVIE_CAST, CREW)


def _compact_table(warehouse: Warehouse, table: Table, file_bytes: int) -> DataFrame:
    two_smallest_sizes = F.slice(F.sort_array(F.collect_list("length")), 1, 2)
    files_by_segment = warehouse.files(table).groupBy(SEGMENT)
    segment_stats = files_by_segment.agg(
        F.count("*"), F.sum("length"), two_smallest_sizes
    ).collect()
    target_file_counts = {
        segment: max(total_bytes // file_bytes, 1)
        for segment, num_files, total_bytes, smallest_sizes in segment_stats
        if sum(smallest_sizes) < file_bytes
        and num_files > max(total_bytes // file_bytes, 1)
    }
    warehouse.rewrite(table, target_file_counts)
    files_before = sum(num_files for _, num_files, _, _ in segment_stats)
    files_after = warehouse.files(table).count()
    return table_totals(warehouse, table).selectExpr(
        "*", f"{files_before}L AS files_before", f"{files_after}L AS files_after"
    )


@job
def compact(warehouse: Warehouse, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite each segment directory whose two smallest files total less than `file_bytes`.

    Other directories are left untouched. Each directory is swapped as a whole, so an interrupted
    compaction never loses or duplicates rows.

    Returns:
        Each table's totals, read back after compaction, with `files_before` and `files_after`.
    """
    tasks = (
        partial(_compact_table, warehouse, table, file_bytes)
        for table in INSERT_ONLY_TABLES
    )
    return union_all(run_concurrently(warehouse.spark, *tasks))


def preview_compact(spark: SparkSession, root: str, num_appends: int = 5) -> DataFrame:
    """Copy the tables to a scratch warehouse in several appends and return compaction results."""
    source = Warehouse(spark, root)
    warehouse = create_scratch_warehouse(spark)

    def append_in_batches(table: Table) -> None:
        rows = source.read(table)
        for bucket in range(num_appends):
            warehouse.append(
                table,
                rows.filter(F.pmod(F.xxhash64(*table.key), num_appends) == bucket),
            )

    run_concurrently(
        spark, *(partial(append_in_batches, table) for table in INSERT_ONLY_TABLES)
    )
    return compact(warehouse)
