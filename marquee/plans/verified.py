"""Validate and load staged files. Each file is accepted or rejected in full, and loaded once."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.audits.inventory import movie_content_summary
from marquee.bookkeeping import LOADED_FILES, VERIFIED_RECORDS
from marquee.operators.columns import union_all
from marquee.operators.staging import (
    validate_records,
    flag_missing_country,
    with_typed_columns,
)
from marquee.plans.bulk import (
    FILE_KEY,
    apply_records,
    to_target_rows,
    log_processed_files,
    verify_validated_records,
    filter_unprocessed_records,
)
from marquee.plans.listings import merge_movie_genres
from marquee.plans.reviews import refresh_reviews
from marquee.schema import API_RESPONSES, DAILY_TABLES, GENRE, STAGED_RECORDS
from marquee.session import run_concurrently
from marquee.sources.layouts import LAYOUTS, Layout
from marquee.sources.scratch import checkpointed, staged
from marquee.sources.warehouse import Warehouse, WorkingCopy, job


def _with_count(files: DataFrame, rows: DataFrame, count_column: str) -> DataFrame:
    counts = rows.groupBy(FILE_KEY).agg(F.count("*").alias(count_column))
    return files.join(counts, FILE_KEY, "left").fillna(0, count_column)


@job
def load_verified_files(
    warehouse: Warehouse, records: DataFrame, load_no: int | None = None
) -> None:
    """Validate unprocessed files and load the accepted ones into their target tables.

    Rows are loaded from the `verified_<table>` tables. Rejected files, including listing files
    without a country, are quarantined in full. Files are logged last, so an interrupted load can
    be completed by rerunning it.

    Args:
        load_no: The load number to record in the file log. Defaults to the next number.
    """
    validated = validate_records(filter_unprocessed_records(warehouse, records))
    file_results = verify_validated_records(warehouse, flag_missing_country(validated))
    verified = {layout: warehouse.read(VERIFIED_RECORDS[layout]) for layout in LAYOUTS}

    def find_new_rows(layout: Layout) -> DataFrame:
        table, rows = to_target_rows(layout, verified[layout])
        return rows.join(warehouse.read(table), list(table.key), "left_anti").select(
            *FILE_KEY
        )

    files = file_results.withColumn("applied", F.col("accepted"))
    with staged(
        _with_count(files, union_all(map(find_new_rows, LAYOUTS)), "new_rows")
    ) as log_entries:
        load_tasks = (
            partial(apply_records, warehouse, *item) for item in verified.items()
        )
        run_concurrently(warehouse.spark, *load_tasks)
        log_processed_files(warehouse, log_entries, load_no)


def file_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Return the file log, with each file's count of rows still unchanged in the target tables."""
    return _get_file_outcomes(Warehouse(spark, root))


def _get_file_outcomes(warehouse: Warehouse) -> DataFrame:
    files = warehouse.read_or_empty(LOADED_FILES)
    applied_records = warehouse.read(STAGED_RECORDS).join(
        files.filter("applied"), FILE_KEY, "left_semi"
    )
    valid_records = checkpointed(
        validate_records(applied_records).filter(F.col("fault").isNull())
    )

    def find_unchanged_rows(layout: Layout) -> DataFrame:
        layout_records = valid_records.filter(F.col("layout") == LAYOUTS.index(layout))
        table, rows = to_target_rows(layout, with_typed_columns(layout_records, layout))
        # Join on a struct for a null-safe comparison of all columns.
        row_struct = F.struct(*table.columns).alias("whole")
        return rows.select(*FILE_KEY, row_struct).join(
            warehouse.read(table).select(row_struct), "whole", "semi"
        )

    unchanged_rows = union_all(
        find_unchanged_rows(layout).select(*FILE_KEY) for layout in LAYOUTS
    )
    return _with_count(files, unchanged_rows, "standing_rows")


def preview_load_verified_files(spark: SparkSession, root: str) -> DataFrame:
    """Return each movie's content summary as it would be after loading the accepted files."""
    with WorkingCopy(spark, root).copying_ahead(*DAILY_TABLES) as warehouse:
        load_verified_files(warehouse, warehouse.read(STAGED_RECORDS))
    summary = movie_content_summary(warehouse).drop("genre_rows")
    genres = (
        warehouse.read(GENRE)
        .groupBy("movie_id")
        .agg(F.collect_list("genre_id").alias("ids"))
    )
    genre_ids = F.coalesce(F.sort_array("ids"), F.array()).alias("genre_ids")
    with_genres = summary.join(genres, "movie_id", "left")
    return with_genres.select(*summary.columns[:3], genre_ids, *summary.columns[3:])


def preview_arriving_files(spark: SparkSession, root: str, since: date) -> DataFrame:
    """Return each file's outcome when API responses are loaded between two file loads.

    The first load receives the files whose records all predate `since`. The second receives all
    files.
    """
    with WorkingCopy(spark, root).copying_ahead(*DAILY_TABLES) as warehouse:
        records = warehouse.read(STAGED_RECORDS)
        responses = warehouse.read(API_RESPONSES)
        recent_files = (
            records.filter(F.col("load_date") >= since).select(*FILE_KEY).distinct()
        )
        load_verified_files(
            warehouse, records.join(recent_files, FILE_KEY, "left_anti"), load_no=1
        )
        merge_movie_genres(warehouse, responses, since)
        refresh_reviews(warehouse, responses)
        load_verified_files(warehouse, records, load_no=2)
    return _get_file_outcomes(warehouse)
