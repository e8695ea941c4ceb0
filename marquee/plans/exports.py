"""Exports to downstream systems as delimited files and JSON Lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.credits import filter_director_credits
from marquee.operators.responses import PER_REQUEST, get_latest_attempts
from marquee.schema import (
    API_RESPONSES,
    CREW,
    GENRE,
    MOVIE,
    MOVIE_CAST,
    PRODUCTION_COMPANY,
    REVIEWS,
)
from marquee.sources.delimited import read_files, read_records, write_files
from marquee.sources.filesystem import reserve_output_path
from marquee.sources.landing import write_landing_responses, read_landing_responses
from marquee.sources.layouts import REVIEW_FILE, Layout
from marquee.sources.scratch import create_scratch_dir
from marquee.sources.warehouse import Warehouse

# Movies contain both empty strings and nulls, so use the SQL loader null token to tell them apart.
MOVIE_EXPORT = Layout(MOVIE, "~", null_token=r"\N")

DOCUMENT_SCHEMA = """movie_id bigint, title string, genre_ids array<bigint>,
    company_ids array<bigint>, cast_names array<string>, director_names array<string>,
    review_count bigint"""


def export_movie_file(warehouse: Warehouse, folder: str) -> str:
    """Write the movies as tilde-delimited files and return the output path."""
    return write_files(warehouse.read(MOVIE), MOVIE_EXPORT, folder)


def export_review_file(warehouse: Warehouse, folder: str) -> str:
    """Write the reviews as pipe-delimited files and return the output path."""
    return write_files(warehouse.read(REVIEWS), REVIEW_FILE, folder)


def build_movie_documents(warehouse: Warehouse) -> DataFrame:
    """Build one nested row per movie with genres, companies, cast in billing order and directors.

    Each table is aggregated to one row per movie before joining to avoid join fan-out.
    """

    def aggregate_by_movie(
        df: DataFrame, column_name: str, agg_expr: Column
    ) -> DataFrame:
        return df.groupBy("movie_id").agg(agg_expr.alias(column_name))

    def collect_sorted(column: Column | str) -> Column:
        return F.sort_array(F.collect_list(column))

    billing_order = F.struct(
        F.col("cast_order").isNull(), "cast_order", "cast_id", "name"
    )
    named_cast = warehouse.read(MOVIE_CAST).filter(F.col("name").isNotNull())
    directors = filter_director_credits(warehouse.read(CREW))
    array_columns = {
        "genre_ids": (warehouse.read(GENRE), collect_sorted("genre_id")),
        "company_ids": (
            warehouse.read(PRODUCTION_COMPANY),
            collect_sorted("company_id"),
        ),
        "cast_names": (named_cast, collect_sorted(billing_order)["name"]),
        "director_names": (directors, F.sort_array(F.collect_set("name"))),
    }
    documents = warehouse.read(MOVIE).select("movie_id", "title")
    for column_name, (df, agg_expr) in array_columns.items():
        documents = documents.join(
            aggregate_by_movie(df, column_name, agg_expr), "movie_id", "left"
        )
    review_counts = aggregate_by_movie(
        warehouse.read(REVIEWS), "review_count", F.count("*")
    )
    documents = documents.join(review_counts, "movie_id", "left").fillna(
        0, "review_count"
    )
    return documents.withColumns(
        {
            column_name: F.coalesce(column_name, F.array())
            for column_name in array_columns
        }
    )


def export_movie_documents(warehouse: Warehouse, folder: str) -> str:
    """Write one JSON document per movie, overwriting earlier exports, and return the path."""
    output_path = reserve_output_path(warehouse.spark, folder, "movie_documents")
    build_movie_documents(warehouse).write.json(
        output_path, mode="overwrite", ignoreNullFields=False
    )
    return output_path


def preview_movie_file(spark: SparkSession, root: str) -> DataFrame:
    """Export the movies to a scratch directory and read back each movie's raw record."""
    output_path = export_movie_file(Warehouse(spark, root), create_scratch_dir(spark))
    movie_id = F.substring_index("record_text", MOVIE_EXPORT.separator, 1).cast(
        "bigint"
    )
    records = read_records(spark, output_path, MOVIE_EXPORT.separator)
    return records.select(movie_id.alias("movie_id"), "record_text")


def preview_review_file(spark: SparkSession, root: str) -> DataFrame:
    """Export the reviews to a scratch directory and read them back."""
    output_path = export_review_file(Warehouse(spark, root), create_scratch_dir(spark))
    return read_files(spark, REVIEW_FILE, output_path)


def preview_movie_documents(spark: SparkSession, root: str) -> DataFrame:
    """Export the movie documents to a scratch directory and read them back."""
    output_path = export_movie_documents(
        Warehouse(spark, root), create_scratch_dir(spark)
    )
    return spark.read.json(output_path, schema=DOCUMENT_SCHEMA, mode="FAILFAST")


def preview_landing(spark: SparkSession, root: str) -> DataFrame:
    """Write the responses as JSON Lines and read back the latest response for each request."""
    folder = create_scratch_dir(spark)
    write_landing_responses(Warehouse(spark, root).read(API_RESPONSES), folder)
    latest_attempts = get_latest_attempts(
        read_landing_responses(spark, folder).drop("language")
    )
    return latest_attempts.select(
        *PER_REQUEST, "response_id", "fetched_at", "attempts", "body"
    )
