"""Bulk loads from the staged records of delimited files, one table at a time.

Most files are loaded at the record level: invalid records are quarantined, and duplicate keys are
resolved by keeping the last record. A listing file covers one country on one day, and a partial
snapshot would be misleading, so it is loaded all-or-nothing. Each load ends by logging its files
as processed, and later loads skip them, so an old file never overwrites newer data.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.bookkeeping import LOADED_FILES, QUARANTINED_RECORDS, VERIFIED_RECORDS
from marquee.operators.ranking import max_by_key
from marquee.operators.skew import prepare_for_skew_join
from marquee.operators.staging import (
    file_verdicts,
    validate_records,
    parse_records,
    flag_missing_country,
    with_typed_columns,
)
from marquee.plans.listings import replace_genre_sets
from marquee.plans.reviews import upsert_reviews
from marquee.schema import GENRE, NOW_PLAYING, REVIEWS, STAGED_RECORDS, Table
from marquee.session import alongside, run_concurrently
from marquee.sources.layouts import (
    CAST_FILE,
    COMPANY_FILE,
    CREW_FILE,
    GENRE_FILE,
    LAYOUTS,
    LISTING_FILE,
    MOVIE_FILE,
    REVIEW_FILE,
    Layout,
)
from marquee.sources.scratch import Scratch, checkpointed, staged
from marquee.sources.warehouse import Warehouse, WorkingCopy, job

FILE_KEY = ["file_id", "target_table"]


def filter_unprocessed_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Return the records from files that no previous load has applied or rejected."""
    if not warehouse.exists(LOADED_FILES):
        return records
    return records.join(warehouse.read(LOADED_FILES), FILE_KEY, "left_anti")


def log_processed_files(
    warehouse: Warehouse, log_entries: DataFrame, load_no: int | None = None
) -> None:
    """Log files as processed under `load_no`, which defaults to the next load number."""
    if load_no is None and warehouse.exists(LOADED_FILES):
        (load_no,) = warehouse.read(LOADED_FILES).agg(F.max("load_no") + 1).first()
    warehouse.append(
        LOADED_FILES, log_entries.withColumn("load_no", F.lit(load_no or 1))
    )


def to_target_rows(layout: Layout, records: DataFrame) -> tuple[Table, DataFrame]:
    """Return a layout's target table and its typed records with all of that table's columns."""
    if layout is LISTING_FILE:
        return NOW_PLAYING, records.withColumn("now_playing_date", F.col("load_date"))
    return layout.table, records


def apply_records(warehouse: Warehouse, layout: Layout, fitting: DataFrame) -> None:
    """Apply the valid, typed records in `fitting` to their target table. This is idempotent."""
    table, rows = to_target_rows(layout, fitting)
    if table is GENRE:
        latest_files = rows.groupBy("movie_id").agg(
            F.max_by("file_id", "record_id").alias("file_id")
        )
        latest_rows = rows.join(
            prepare_for_skew_join(latest_files), latest_files.columns, "left_semi"
        )
        replace_genre_sets(warehouse, latest_rows.select(*GENRE.columns).distinct())
    elif table is REVIEWS:
        upsert_reviews(warehouse, _deduplicate_keep_last(rows, table))
    elif table is NOW_PLAYING:
        warehouse.merge(table, _deduplicate_keep_last(rows, table))
    else:
        warehouse.insert_new(table, _deduplicate_keep_last(rows, table))


def _deduplicate_keep_last(records: DataFrame, table: Table) -> DataFrame:
    candidates = records.select("record_id", *table.columns)
    return max_by_key(candidates, table.key, "record_id").select(*table.columns)


def _with_is_stored(rows: DataFrame, warehouse: Warehouse, table: Table) -> DataFrame:
    """Add an `is_stored` flag, checkpointed so that later writes to the table don't change it."""
    existing_keys = warehouse.read(table).select(
        *table.key, F.lit(True).alias("is_stored")
    )
    return checkpointed(
        rows.join(existing_keys, list(table.key), "left").fillna(False, "is_stored")
    )


def _quarantine_files(
    warehouse: Warehouse, records: DataFrame, rejected_files: DataFrame
) -> None:
    rejected_records = records.join(rejected_files, FILE_KEY, "left_semi").fillna(
        "file_refused", "fault"
    )
    warehouse.insert_new(QUARANTINED_RECORDS, rejected_records)


@contextmanager
def _stage_valid_records(
    warehouse: Warehouse, records: DataFrame, layout: Layout
) -> Iterator[DataFrame]:
    with staged(
        parse_records(filter_unprocessed_records(warehouse, records), layout)
    ) as parsed:
        is_valid = F.col("fault").isNull()
        quarantine_invalid = partial(
            warehouse.insert_new, QUARANTINED_RECORDS, parsed.filter(~is_valid)
        )
        with alongside(warehouse.spark, quarantine_invalid):
            yield parsed.filter(is_valid)
        files = parsed.groupBy(FILE_KEY).agg(F.count("*").alias("records"))
        log_processed_files(
            warehouse,
            files.withColumns({"applied": F.lit(True), "new_rows": F.lit(None)}),
        )


def _insert_records(
    warehouse: Warehouse, records: DataFrame, layout: Layout
) -> DataFrame:
    with _stage_valid_records(warehouse, records, layout) as valid_records:
        flagged = _with_is_stored(
            _deduplicate_keep_last(valid_records, layout.table), warehouse, layout.table
        )
        result = flagged.select(
            *layout.table.columns, (~F.col("is_stored")).alias("inserted")
        )
        warehouse.append(layout.table, result.filter("inserted"))
    return result


@job
def load_movie_files(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert new movies and return the deduplicated rows with an `inserted` flag."""
    return _insert_records(warehouse, records, MOVIE_FILE)


@job
def load_company_files(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert new companies and return the deduplicated rows with an `inserted` flag."""
    return _insert_records(warehouse, records, COMPANY_FILE)


@job
def load_cast_files(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert new cast credits and return the deduplicated rows with an `inserted` flag."""
    return _insert_records(warehouse, records, CAST_FILE)


@job
def load_crew_files(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert new crew credits and return the deduplicated rows with an `inserted` flag."""
    return _insert_records(warehouse, records, CREW_FILE)


@job
def load_genre_files(warehouse: Warehouse, records: DataFrame) -> None:
    """Replace each movie's genres with those from the latest file that contains the movie."""
    with _stage_valid_records(warehouse, records, GENRE_FILE) as valid_records:
        apply_records(warehouse, GENRE_FILE, valid_records)


@job
def load_review_files(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert the reviews, whether or not their movies exist in the movie table."""
    with _stage_valid_records(warehouse, records, REVIEW_FILE) as valid_records:
        apply_records(warehouse, REVIEW_FILE, valid_records)


@job
def load_listing_files(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert fully valid listing files as snapshots for their country and load date.

    Returns:
        The deduplicated snapshot rows, with `replaced` set on those that overwrote an existing row.
    """
    parsed = flag_missing_country(
        parse_records(filter_unprocessed_records(warehouse, records), LISTING_FILE)
    )
    with Scratch(warehouse.spark) as scratch:
        parsed = scratch.save(to_target_rows(LISTING_FILE, parsed)[1])
        file_results = scratch.save(
            file_verdicts(parsed.withColumn("key", F.col("movie_id")))
        )
        rejected_files = file_results.filter(~F.col("accepted"))
        deduplicated = _deduplicate_keep_last(
            parsed.join(rejected_files, FILE_KEY, "left_anti"), NOW_PLAYING
        )
        snapshots, _ = run_concurrently(
            warehouse.spark,
            lambda: _with_is_stored(deduplicated, warehouse, NOW_PLAYING),
            lambda: _quarantine_files(warehouse, parsed, rejected_files),
        )
        warehouse.merge(NOW_PLAYING, snapshots)
        log_processed_files(
            warehouse,
            file_results.selectExpr("*", "accepted AS applied", "NULL AS new_rows"),
        )
    return snapshots.withColumnRenamed("is_stored", "replaced")


@job
def verify_staged_files(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Accept or reject each file as a whole, and return the per-file validation results.

    The typed rows of accepted files overwrite the `verified_<table>` staging tables. All records
    of rejected files are quarantined. `load_verified_files` runs this step and then loads the
    accepted files.
    """
    return verify_validated_records(warehouse, validate_records(records))


def verify_validated_records(
    warehouse: Warehouse, validated_records: DataFrame
) -> DataFrame:
    """Same as `verify_staged_files`, for records that have already been validated."""
    with Scratch(warehouse.spark) as scratch:
        validated_records = scratch.save(validated_records, partition_by="layout")
        file_results = checkpointed(file_verdicts(validated_records))
        rejected_files = file_results.filter(~F.col("accepted"))

        def write_accepted_records(layout: Layout) -> None:
            layout_records = validated_records.filter(
                F.col("layout") == LAYOUTS.index(layout)
            )
            accepted_records = layout_records.join(
                rejected_files, FILE_KEY, "left_anti"
            )
            warehouse.overwrite(
                VERIFIED_RECORDS[layout], with_typed_columns(accepted_records, layout)
            )

        run_concurrently(
            warehouse.spark,
            lambda: _quarantine_files(warehouse, validated_records, rejected_files),
            *(partial(write_accepted_records, layout) for layout in LAYOUTS),
        )
    return file_results


def preview_load_movie_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the movies in the staged files, flagging those that would be inserted."""
    with WorkingCopy(spark, root).copying_ahead(MOVIE_FILE.table) as warehouse:
        return load_movie_files(warehouse, warehouse.read(STAGED_RECORDS))


def preview_load_company_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the companies in the staged files, flagging those that would be inserted."""
    with WorkingCopy(spark, root).copying_ahead(COMPANY_FILE.table) as warehouse:
        return load_company_files(warehouse, warehouse.read(STAGED_RECORDS))


def preview_load_cast_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the cast credits in the staged files, flagging those that would be inserted."""
    with WorkingCopy(spark, root).copying_ahead(CAST_FILE.table) as warehouse:
        return load_cast_files(warehouse, warehouse.read(STAGED_RECORDS))


def preview_load_crew_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the crew credits in the staged files, flagging those that would be inserted."""
    with WorkingCopy(spark, root).copying_ahead(CREW_FILE.table) as warehouse:
        return load_crew_files(warehouse, warehouse.read(STAGED_RECORDS))


def preview_load_genre_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the genre table as it would be after loading the staged files."""
    with WorkingCopy(spark, root).copying_ahead(GENRE) as warehouse:
        load_genre_files(warehouse, warehouse.read(STAGED_RECORDS))
    return warehouse.read(GENRE)


def preview_load_review_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the review table as it would be after loading the staged files."""
    with WorkingCopy(spark, root).copying_ahead(REVIEWS) as warehouse:
        load_review_files(warehouse, warehouse.read(STAGED_RECORDS))
    return warehouse.read(REVIEWS)


def preview_load_listing_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the staged snapshot rows, flagging those that would replace an existing row."""
    with WorkingCopy(spark, root).copying_ahead(NOW_PLAYING) as warehouse:
        return load_listing_files(warehouse, warehouse.read(STAGED_RECORDS))


def preview_verify_staged_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the validation result for each staged file."""
    warehouse = WorkingCopy(spark, root)
    return verify_staged_files(warehouse, warehouse.read(STAGED_RECORDS))
