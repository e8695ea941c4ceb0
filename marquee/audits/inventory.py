"""Warehouse row counts and column profiles for verifying the result of a load or import."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schema
from marquee.operators.columns import union_all
from marquee.schema import CONTENT_TABLES, DAILY_TABLES, MOVIE, REVIEWS, Field, Table
from marquee.sources.warehouse import Warehouse

ROW_COUNTS = {
    "snapshot_rows": schema.NOW_PLAYING,
    "genre_rows": schema.GENRE,
    "company_rows": schema.PRODUCTION_COMPANY,
    "cast_rows": schema.MOVIE_CAST,
    "crew_rows": schema.CREW,
    "review_rows": schema.REVIEWS,
}


def movie_content_summary(warehouse: Warehouse) -> DataFrame:
    """Return per-table row counts, review characters and total popularity for every movie id."""
    extra_metrics = {
        REVIEWS: ["length(review_text) AS review_chars"],
        schema.NOW_PLAYING: ["popularity AS popularity_sum"],
    }

    def select_metrics(name: str, table: Table) -> DataFrame:
        return warehouse.read(table).selectExpr(
            "movie_id", f"1 AS {name}", *extra_metrics.get(table, ())
        )

    metric_cols = [*ROW_COUNTS, "review_chars", "popularity_sum"]
    metrics_df = union_all(
        select_metrics(name, table) for name, table in ROW_COUNTS.items()
    )
    totals_df = metrics_df.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    movies_df = warehouse.read(MOVIE).select(
        "movie_id", F.lit(True).alias("is_stored"), "title"
    )
    return (
        movies_df.join(totals_df, "movie_id", "full")
        .fillna(0, metric_cols)
        .fillna(False, "is_stored")
    )


def movie_inventory(warehouse: Warehouse) -> DataFrame:
    """Return per-table row counts and review characters for movies stored or in a snapshot."""
    summary_df = movie_content_summary(warehouse).drop("popularity_sum")
    return summary_df.filter(F.col("is_stored") | (F.col("snapshot_rows") > 0))


def table_totals(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return one row with the table's name and its row, movie, null and text code point counts."""

    def sum_columns(columns: list[Column]) -> Column:
        return sum(F.coalesce(F.sum(column), F.lit(0)) for column in columns)

    return warehouse.read(table).select(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        sum_columns([F.isnull(name).cast("int") for name in table.columns]).alias(
            "null_values"
        ),
        sum_columns(
            [F.length(f.name) for f in table.fields if f.type == "string"]
        ).alias("text_chars"),
    )


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Count the `rows` and distinct `movies` in each table that the daily load writes to."""
    count_exprs = (
        F.count("*").alias("rows"),
        F.count_distinct("movie_id").alias("movies"),
    )
    return union_all(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"), *count_exprs
        )
        for table in DAILY_TABLES
    )


def column_profile(warehouse: Warehouse) -> DataFrame:
    """Profile each content table column: row count, null count, maximum text length and checksum.

    The checksum hashes each value with its row's key and is order-independent, so two copies
    of a table have the same profile regardless of their physical layout.
    """

    def build_column_stats(table: Table, ordinal: int, field: Field) -> Column:
        max_length_sql = (
            f"max(length({field.name}))"
            if field.type == "string"
            else "CAST(NULL AS int)"
        )
        return F.expr(
            f"""struct('{table.name}' AS table_name, '{field.name}' AS column_name,
                       {ordinal} AS ordinal, count(*) AS row_count,
                       count_if({field.name} IS NULL) AS null_count, {max_length_sql} AS max_length,
                       bit_xor(xxhash64({", ".join(table.key)}, {field.name})) AS checksum)"""
        )

    def profile_table(table: Table) -> DataFrame:
        column_stats = [
            build_column_stats(table, n, field)
            for n, field in enumerate(table.fields, start=1)
        ]
        summary_df = warehouse.read(table).agg(F.array(*column_stats).alias("columns"))
        return summary_df.select(F.inline("columns"))

    return union_all(map(profile_table, CONTENT_TABLES))
