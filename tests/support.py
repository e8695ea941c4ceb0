"""Shared test helpers for writing small tables and comparing results with reference SQL."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marquee.schema import (
    API_RESPONSES,
    CONTENT_TABLES,
    LOAD_FILE_LINES,
    LOAD_FILES,
    STAGED_RECORDS,
    Table,
)

INPUT_TABLES = (
    *CONTENT_TABLES,
    API_RESPONSES,
    STAGED_RECORDS,
    LOAD_FILES,
    LOAD_FILE_LINES,
)

DAY = date(2019, 6, 30)
MIDNIGHT = datetime(2019, 6, 30, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def to_arrow_table(table: Table, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def make_response(
    number: int, endpoint: str, body: dict | str | None, **overrides: object
) -> dict:
    """Build an API response row. `fetched_at` defaults to `number` seconds into DAY."""
    return {
        "response_id": number,
        "endpoint": endpoint,
        "fetch_date": DAY,
        "language": "en-US",
        "page": 1,
        "fetched_at": MIDNIGHT + timedelta(seconds=number),
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **overrides,
    }


def make_listing_response(number: int, *entries: dict, **overrides: object) -> dict:
    return (
        make_response(number, "now_playing", {"results": entries}, country_code="GB")
        | overrides
    )


def list_part_files(directory: str) -> set[Path]:
    return {file.relative_to(directory) for file in Path(directory).rglob("part-*")}


def simulate_interrupted_swap(table_dir: str) -> None:
    """Simulate a crash mid-overwrite: a partition is deleted, its replacement still in staging."""
    partition_dir = min(Path(table_dir).glob("*=*"))
    (staging_dir := partition_dir.parent / f".spark-staging-{uuid.uuid4()}").mkdir()
    partition_dir.rename(staging_dir / partition_dir.name)


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple | dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Unspecified tables are empty."""
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns, nulls first. Doubles only break ties, as sums can vary slightly."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
        return exact_key, [(1, v) if isinstance(v, float) else (0,) for v in row]

    return sorted(rows, key=sort_key)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that `df` matches the schema and rows of the SQL query, and return the row count."""

    def normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
        def normalize_type(type_: pa.DataType) -> str:
            if pa.types.is_list(type_):
                return f"list of {type_.value_type}"
            return "timestamp" if pa.types.is_timestamp(type_) else str(type_)

        return [(field.name, normalize_type(field.type)) for field in table.schema]

    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert normalize_schema(actual) == normalize_schema(expected), (
        normalize_schema(actual),
        normalize_schema(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    return actual.num_rows
