"""Read and write tables as headerless delimited UTF-8 files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.records import format_record, split_record
from marquee.functions.text import try_cast_text, empty_to_null
from marquee.operators.columns import with_pushdown_barrier
from marquee.operators.lines import assemble_records
from marquee.schema import Field
from marquee.sources.filesystem import reserve_output_path
from marquee.sources.layouts import Layout

# Files with multiline records are not splittable and are read by a single task, so cap their size.
RECORDS_PER_FILE = 250_000

# Spark's defaults would escape with backslashes, end a record at any line break, rewrite CRLF
# inside a field, drop a NUL before a quote and accept unescaped quotes.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "mode": "FAILFAST",
}


def with_record_text(df: DataFrame, layout: Layout) -> DataFrame:
    """Serialize each row to `record_text`. Nulls become the layout's null token or an empty field."""
    record = format_record(
        layout.table.fields, layout.separator, layout.null_token or ""
    )
    return df.withColumn("record_text", record)


def write_files(df: DataFrame, layout: Layout, output_dir: str) -> str:
    """Write the rows to `<output_dir>/<table name>`, overwriting the table's previous export.

    Returns:
        The directory containing the written files.
    """
    path = reserve_output_path(df.sparkSession, output_dir, layout.table.name)
    writer = with_record_text(df, layout).select("record_text").write.mode("overwrite")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    return path


def read_files(spark: SparkSession, layout: Layout, path: str) -> DataFrame:
    """Read delimited files with LF line endings using the table's schema.

    A malformed record fails the read. Use `read_records` for files that may contain bad records.
    """
    if layout.null_token is not None:
        return _parse_strict(read_records(spark, path, layout.separator), layout)
    table = layout.table
    reader = spark.read.schema(table.ddl).options(**_CSV_OPTIONS)
    df = reader.csv(path, sep=layout.separator)
    if table.empty_is_null:
        return df
    # Spark reads an empty field as null, but this table stores it as an empty string.
    string_columns = [field.name for field in table.fields if field.type == "string"]
    return df.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in string_columns}
    )


def _parse_strict(records: DataFrame, layout: Layout) -> DataFrame:
    """Parse records strictly. Spark's reader cannot distinguish quoted and unquoted null tokens."""
    fields = layout.table.fields
    record = F.col("record_text")
    malformed_error = F.raise_error(F.concat(F.lit("malformed record: "), record))

    def parse_field(index: int, field: Field) -> Column:
        text = F.col("texts")[index]
        if field.type == "string":
            return empty_to_null(text) if layout.table.empty_is_null else text
        return F.when(
            text != "", F.coalesce(try_cast_text(text, field.type), malformed_error)
        )

    raw_values = split_record(record, layout.separator, layout.null_token)
    field_count_check = F.when(F.size("texts") == len(fields), True).otherwise(
        malformed_error
    )
    tokenized = with_pushdown_barrier(records, texts=raw_values).filter(
        field_count_check
    )
    return tokenized.select(
        *(parse_field(i, field).alias(field.name) for i, field in enumerate(fields))
    )


def read_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read each record as `record_text`, with its source `file` and `record_no` in that file.

    Lines may end in LF or CRLF. Malformed lines are never dropped, a stray or unclosed quote
    affects only its own line, and even a single large file is read in parallel (see
    `assemble_records`).
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("text"),
        F.lit(separator).alias("separator"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    return assemble_records(lines).select("file", "record_no", "record_text")
