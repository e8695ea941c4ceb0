"""Parse raw load files into staged records for validation and bulk loading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.bookkeeping import SPLIT_RECORDS
from marquee.operators.columns import first_match
from marquee.operators.lines import assemble_records
from marquee.operators.ranking import add_global_row_number
from marquee.operators.skew import prepare_for_skew_join
from marquee.schema import LOAD_FILE_LINES, LOAD_FILES, STAGED_RECORDS
from marquee.sources.delimited import read_records
from marquee.sources.layouts import LAYOUTS
from marquee.sources.warehouse import Warehouse, WorkingCopy, job

_SEPARATORS = {layout.table.name: layout.separator for layout in LAYOUTS}


def _with_record_ids(
    warehouse: Warehouse, records: DataFrame, file_column: str
) -> DataFrame:
    """Assign record ids in file order, starting above the highest existing record or file id."""
    max_id_df = warehouse.read_or_empty(STAGED_RECORDS).agg(
        F.max(F.greatest("record_id", "file_id"))
    )
    numbered = add_global_row_number(records, [file_column, "record_no"], "record_id")
    return numbered.withColumn(
        "record_id", F.col("record_id") + (max_id_df.first()[0] or 0)
    )


@job
def stage_files(
    warehouse: Warehouse,
    location: str,
    target_table: str,
    load_date: date,
    country_id: int | None = None,
) -> None:
    """Append records from delimited files to the staging table. Listing files need `country_id`."""
    if target_table not in _SEPARATORS:
        raise ValueError(f"there is no file layout for {target_table}")
    raw_records = read_records(warehouse.spark, location, _SEPARATORS[target_table])
    records = _with_record_ids(warehouse, raw_records, "file")
    files = prepare_for_skew_join(
        records.groupBy("file").agg(F.min("record_id").alias("file_id"))
    )
    metadata = {
        "target_table": target_table,
        "load_date": load_date,
        "country_id": country_id,
    }
    files_with_metadata = files.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )
    warehouse.append(STAGED_RECORDS, records.join(files_with_metadata, "file"))


@job
def stage_file_lines(warehouse: Warehouse) -> None:
    """Stage the pending files in `load_file_lines`, processing each file only once.

    All records, including malformed ones, are written to `split_records`. Records of files
    described in `load_files` are also appended to the staging table. Files without a known target
    table are parsed as comma-separated.
    """
    files = warehouse.read(LOAD_FILES)
    processed = warehouse.read_or_empty(SPLIT_RECORDS)
    processed_files = processed.select("file_id").distinct()
    pending_lines = warehouse.read(LOAD_FILE_LINES).join(
        processed_files, "file_id", "left_anti"
    )
    cases = (
        (F.col("target_table") == name, separator)
        for name, separator in _SEPARATORS.items()
    )
    lines = (
        pending_lines.join(files, "file_id", "left")
        .withColumnsRenamed({"file_id": "file", "line_no": "line"})
        .withColumn("separator", first_match(cases).otherwise(","))
        .repartitionByRange("file", "line")
        .withColumn("block", F.spark_partition_id())
    )
    records = assemble_records(lines).withColumnRenamed("file", "file_id")
    warehouse.insert_new(SPLIT_RECORDS, records.join(files, "file_id", "left"))

    file_key = ["file_id", "target_table"]
    staged_files = warehouse.read_or_empty(STAGED_RECORDS).select(*file_key).distinct()
    records_with_target = warehouse.read(SPLIT_RECORDS).filter(
        F.col("target_table").isNotNull()
    )
    new_records = records_with_target.join(staged_files, file_key, "left_anti")
    warehouse.append(
        STAGED_RECORDS, _with_record_ids(warehouse, new_records, "file_id")
    )


def preview_stage_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return `split_records` as it would be after parsing the pending files."""
    warehouse = WorkingCopy(spark, root)
    stage_file_lines(warehouse)
    return warehouse.read(SPLIT_RECORDS)
