"""Initialize a warehouse from scratch or by importing the tables of an existing database."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marquee.audits.inventory import column_profile
from marquee.bookkeeping import BOOKKEEPING_TABLES
from marquee.operators.columns import union_all
from marquee.plans.lookups import (
    load_genre_lookup,
    create_countries_df,
    set_language,
    track_countries,
)
from marquee.schema import (
    API_RESPONSES,
    CONTENT_TABLES,
    CURRENT_LANGUAGE,
    FULL_COUNTRY_LIST,
    GENRE_TYPE,
    TRACKED_COUNTRY_LIST,
    WAREHOUSE_TABLES,
    Table,
)
from marquee.session import run_concurrently
from marquee.sources.scratch import checkpointed
from marquee.sources.service import DEFAULT_LANGUAGE
from marquee.sources.warehouse import Warehouse, job, create_scratch_warehouse

# The countries that a new warehouse tracks.
DEFAULT_COUNTRIES = {
    "AU": "Australia",
    "CA": "Canada",
    "GB": "United Kingdom",
    "IE": "Ireland",
    "US": "United States of America",
}


class WarehouseExistsError(Exception):
    """Raised when initialization would overwrite existing tables and `reset` is not set."""


class ReconciliationError(Exception):
    """Raised when imported tables differ from their source."""


def create_tables(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Create empty tables, overwriting any that already exist."""
    writes = (
        partial(warehouse.overwrite, table, warehouse.empty(table)) for table in tables
    )
    run_concurrently(warehouse.spark, *writes)


@job
def initialize(
    warehouse: Warehouse, responses: DataFrame, run_date: date, reset: bool = False
) -> None:
    """Create the tables and seed the default countries, default language and genre lookup.

    Raises:
        WarehouseExistsError: If a table already exists, unless `reset` allows truncating it.
    """
    existing = set(filter(warehouse.exists, WAREHOUSE_TABLES + BOOKKEEPING_TABLES))
    if existing and not reset:
        names = ", ".join(sorted(table.name for table in existing))
        raise WarehouseExistsError(f"{warehouse.root} already holds {names}")

    create_tables(warehouse, existing.union(WAREHOUSE_TABLES))
    countries = create_countries_df(warehouse.spark, DEFAULT_COUNTRIES)
    run_concurrently(
        warehouse.spark,
        lambda: track_countries(warehouse, countries, run_date),
        lambda: set_language(warehouse, DEFAULT_LANGUAGE, run_date),
        lambda: load_genre_lookup(warehouse, responses),
    )


@job
def import_tables(warehouse: Warehouse, source: str) -> DataFrame:
    """Overwrite the content tables with those in the `source` directory and register SQL views.

    Returns:
        The profile of every column, computed by reading back the imported tables.

    Raises:
        ReconciliationError: If a column's profile differs from that in the source.
    """
    spark = warehouse.spark
    source_warehouse = Warehouse(warehouse.spark, source)
    if source_warehouse.is_same_place(warehouse):
        raise ValueError(f"cannot import {source} into itself")

    copy_tasks = (
        partial(warehouse.overwrite, table, source_warehouse.read(table))
        for table in CONTENT_TABLES
    )
    other_tables = (table for table in WAREHOUSE_TABLES if table not in CONTENT_TABLES)
    missing_tables = [table for table in other_tables if not warehouse.exists(table)]
    expected, *_ = run_concurrently(
        spark,
        lambda: set(column_profile(source_warehouse).collect()),
        lambda: create_tables(warehouse, missing_tables),
        *copy_tasks,
    )
    profile, _ = run_concurrently(
        spark,
        lambda: checkpointed(column_profile(warehouse)),
        lambda: warehouse.register_views(WAREHOUSE_TABLES),
    )
    mismatches = [
        f"{row.table_name}.{row.column_name}"
        for row in expected - set(profile.collect())
    ]
    if mismatches:
        raise ReconciliationError(
            f"not read back as written: {', '.join(sorted(mismatches))}"
        )
    return profile.drop("checksum")


def preview_initialize(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Return the seed rows of a new warehouse, given the responses under `root`."""
    warehouse = create_scratch_warehouse(spark)
    initialize(warehouse, Warehouse(spark, root).read(API_RESPONSES), run_date)

    def read_seed_rows(table: Table, *columns: str) -> DataFrame:
        return warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", *columns
        )

    tracked_since = "initial_date_tracked AS tracked_since"
    return union_all(
        [
            read_seed_rows(
                TRACKED_COUNTRY_LIST,
                "country_id AS id",
                "country_code AS label",
                tracked_since,
            ),
            read_seed_rows(
                FULL_COUNTRY_LIST, "country_id AS id", "country_code AS label"
            ),
            read_seed_rows(CURRENT_LANGUAGE, "translation_id AS label", tracked_since),
            read_seed_rows(GENRE_TYPE, "genre_id AS id", "genre_name AS label"),
        ]
    )


def preview_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the tables under `root` into a scratch warehouse and return its column profile."""
    return import_tables(create_scratch_warehouse(spark), root)
