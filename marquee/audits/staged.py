"""Database-style constraint checks that list violations in staged records.

Each check covers the well-formed staged records of all layouts in a single scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import text_width
from marquee.operators import staging
from marquee.operators.columns import with_pushdown_barrier
from marquee.schema import STAGED_RECORDS
from marquee.sources.warehouse import Warehouse


def _find_invalid_fields(
    spark: SparkSession, root: str, is_invalid: Callable[[Column, Column], Column]
) -> DataFrame:
    fields_df = staging.explode_fields(Warehouse(spark, root).read(STAGED_RECORDS))
    invalid_df = fields_df.filter(is_invalid(F.col("value"), F.col("rule")))
    return invalid_df.withColumn("column_name", F.col("rule.name"))


def check_required_values(spark: SparkSession, root: str) -> DataFrame:
    """Find records with a null in a key column."""
    invalid_df = _find_invalid_fields(spark, root, staging.is_null_key)
    return invalid_df.select("record_id", "column_name", "file_id", "target_table")


def check_text_widths(spark: SparkSession, root: str) -> DataFrame:
    """Find text values that exceed their column's declared width."""
    return _find_invalid_fields(spark, root, staging.is_too_wide).select(
        "record_id",
        "column_name",
        "target_table",
        F.col("rule.width").alias("declared_width"),
        text_width(F.col("value")).alias("text_length"),
    )


def check_value_types(spark: SparkSession, root: str) -> DataFrame:
    """Find values that cannot be cast to their column's type."""
    return _find_invalid_fields(spark, root, staging.fails_to_convert).select(
        "record_id",
        "column_name",
        "target_table",
        F.col("rule.type").alias("expected_type"),
        F.col("value").alias("raw_value"),
    )


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Find duplicate primary keys within a file, counting `copies` and distinct `versions`."""
    records_df = staging.split_records(Warehouse(spark, root).read(STAGED_RECORDS))
    keyed_df = with_pushdown_barrier(records_df, key=staging.record_key()).filter(
        "key IS NOT NULL"
    )
    # Compare versions by hash to avoid shuffling long record text.
    record_hash = F.unhex(F.sha2("record_text", 256))
    key_counts_df = keyed_df.groupBy(
        "file_id", "target_table", "key.movie_id", "key.second_key"
    ).agg(F.count("*").alias("copies"), F.count_distinct(record_hash).alias("versions"))
    return key_counts_df.filter(F.col("copies") > 1)
