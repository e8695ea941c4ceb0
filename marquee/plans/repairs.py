"""Repair data quality issues that earlier loaders left in the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.bookkeeping import CREDITS_WORKLIST, PENDING_REPAIRS
from marquee.operators.columns import union_all
from marquee.operators.entries import get_latest_rows
from marquee.operators.requests import build_movie_requests, add_query_parameters
from marquee.operators.responses import PER_MOVIE, decode_latest_responses
from marquee.plans.worklists import get_current_language
from marquee.schema import API_RESPONSES, CREW, MOVIE, MOVIE_CAST, Table
from marquee.session import run_concurrently
from marquee.sources.scratch import checkpointed
from marquee.sources.service import CAST_MAPPING, CREDITS, CREW_MAPPING
from marquee.sources.warehouse import Warehouse, WorkingCopy, job

# Columns where the string "None" always means null. Excludes title, where it is a valid value.
_NONE_AS_NULL_COLUMNS = ("overview", "homepage", "imdb_id", "status", "tagline")


@job
def repair_missing_credits(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Backfill credits for stored movies that have none, or request them if none have landed.

    The movies are recorded as pending before any credits are written, so if an interrupted run
    leaves a movie with only its cast or its crew, the next run completes it.

    Returns:
        One row per affected movie, with the id of the response used, if any, and its cast and
        crew row counts after the repair.
    """
    credited_ids = union_all(
        warehouse.read(table).select("movie_id") for table in (MOVIE_CAST, CREW)
    )
    uncredited_ids = (
        warehouse.read(MOVIE)
        .select("movie_id")
        .join(credited_ids.distinct(), "movie_id", "anti")
    )
    credit_responses = decode_latest_responses(responses, CREDITS, PER_MOVIE)
    pending_ids = uncredited_ids.union(
        warehouse.read_or_empty(PENDING_REPAIRS)
    ).distinct()
    to_repair = checkpointed(pending_ids.join(credit_responses, "movie_id", "left"))
    warehouse.overwrite(PENDING_REPAIRS, to_repair)

    missing_requests = build_movie_requests(
        to_repair.filter(F.col("response_id").isNull()), [CREDITS]
    )
    requests = add_query_parameters(missing_requests, get_current_language(warehouse))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert_new(
            MOVIE_CAST, get_latest_rows(to_repair, CAST_MAPPING)
        ),
        lambda: warehouse.insert_new(CREW, get_latest_rows(to_repair, CREW_MAPPING)),
        lambda: warehouse.overwrite(CREDITS_WORKLIST, requests),
    )
    warehouse.overwrite(PENDING_REPAIRS, warehouse.empty(PENDING_REPAIRS))

    def add_row_count(movies: DataFrame, table: Table, count_column: str) -> DataFrame:
        credit_rows = warehouse.read(table).join(to_repair, "movie_id", "left_semi")
        counts = credit_rows.groupBy("movie_id").agg(F.count("*").alias(count_column))
        return movies.join(counts, "movie_id", "left").fillna(0, count_column)

    repaired = add_row_count(
        to_repair.select("movie_id", "response_id"), MOVIE_CAST, "cast_rows"
    )
    return add_row_count(repaired, CREW, "crew_rows")


@job
def repair_none_text(warehouse: Warehouse) -> DataFrame:
    """Replace the string "None" with null where earlier loaders stored it for a missing value.

    Returns:
        The id of each updated movie, with the number of replaced values in `repaired`.
    """
    is_none = {name: F.col(name).eqNullSafe("None") for name in _NONE_AS_NULL_COLUMNS}
    none_count = sum(flag.cast("int") for flag in is_none.values())
    affected = (
        warehouse.read(MOVIE)
        .withColumn("repaired", none_count)
        .filter(F.col("repaired") > 0)
    )
    cleaned_columns = {
        name: F.when(~flag, F.col(name)) for name, flag in is_none.items()
    }
    repaired = checkpointed(affected.withColumns(cleaned_columns))
    warehouse.merge(MOVIE, repaired)
    return repaired.select("movie_id", "repaired")


def preview_repair_missing_credits(spark: SparkSession, root: str) -> DataFrame:
    """Return the movies without credits and the repair result for each."""
    with WorkingCopy(spark, root).copying_ahead(MOVIE_CAST, CREW) as warehouse:
        return repair_missing_credits(warehouse, warehouse.read(API_RESPONSES))


def preview_repair_none_text(spark: SparkSession, root: str) -> DataFrame:
    """Return the repaired movie table, with each row's count of replaced values in `repaired`."""
    with WorkingCopy(spark, root).copying_ahead(MOVIE) as warehouse:
        repair_counts = repair_none_text(warehouse)
    return (
        warehouse.read(MOVIE)
        .join(repair_counts, "movie_id", "left")
        .fillna(0, "repaired")
    )
