"""Build worklists for the fetcher, which runs outside Spark because the API is rate limited."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.bookkeeping import FETCH_WORKLIST, RETRY_WORKLIST
from marquee.functions.json import parse_object
from marquee.operators.listings import find_missing_movie_ids
from marquee.operators.ranking import add_global_row_number
from marquee.operators.requests import build_daily_requests
from marquee.operators.responses import (
    PER_REQUEST,
    RECENCY,
    decode,
    get_latest_attempts,
)
from marquee.schema import (
    API_RESPONSES,
    CURRENT_LANGUAGE,
    MOVIE,
    NOW_PLAYING,
    TRACKED_COUNTRY_LIST,
)
from marquee.sources.service import DEFAULT_LANGUAGE, REQUESTS_PER_SECOND
from marquee.sources.warehouse import Warehouse, WorkingCopy, job


def get_current_language(warehouse: Warehouse) -> str:
    """Return the most recently set request language, or the default if none is set."""
    if not warehouse.exists(CURRENT_LANGUAGE):
        return DEFAULT_LANGUAGE
    newest_first = (F.desc("initial_date_tracked"), "translation_id")
    setting = warehouse.read(CURRENT_LANGUAGE).orderBy(*newest_first).first()
    return setting.translation_id if setting else DEFAULT_LANGUAGE


def write_fetch_worklist(
    warehouse: Warehouse, missing_ids: DataFrame, movies: DataFrame
) -> None:
    """Overwrite the fetch worklist, given the ids of the missing and stored movies."""
    countries = warehouse.read(TRACKED_COUNTRY_LIST)
    requests = build_daily_requests(
        countries, missing_ids, movies, get_current_language(warehouse)
    )
    warehouse.overwrite(FETCH_WORKLIST, requests)


@job
def build_fetch_worklist(warehouse: Warehouse) -> None:
    """Write the daily requests: listings, missing movies' details and credits, and all reviews."""
    movies = warehouse.read(MOVIE)
    write_fetch_worklist(
        warehouse, find_missing_movie_ids(warehouse.read(NOW_PLAYING), movies), movies
    )


@job
def build_retry_worklist(warehouse: Warehouse, responses: DataFrame) -> None:
    """Write the requests that never got a valid response, with the status of the last attempt."""
    is_valid = F.col("reason").isNull()
    status = parse_object(F.col("body"), "status_code bigint")["status_code"]
    attempts = decode(responses).select(
        *PER_REQUEST,
        *RECENCY,
        is_valid.alias("is_good"),
        F.when(~is_valid, status).alias("status"),
    )
    requests = get_latest_attempts(attempts, F.bool_or("is_good").alias("is_answered"))
    failed = requests.filter(~F.col("is_answered")).withColumnsRenamed(
        {"fetched_at": "last_attempt_at", "status": "last_status"}
    )
    warehouse.overwrite(RETRY_WORKLIST, failed)


def schedule_review_refresh(
    spark: SparkSession, root: str, run_date: date
) -> DataFrame:
    """Assign a `slot` and a due time to each stored movie's review request.

    Requests start at midnight UTC and respect the rate limit. The most recently played movies are
    scheduled first, so an interrupted refresh still covers the highest-priority movies.
    """
    warehouse = Warehouse(spark, root)
    snapshots = warehouse.read(NOW_PLAYING).groupBy("movie_id")
    last_played = snapshots.agg(F.max("now_playing_date").alias("last_played"))
    movies = (
        warehouse.read(MOVIE).select("movie_id").join(last_played, "movie_id", "left")
    )
    queue = add_global_row_number(
        movies, [F.desc_nulls_last("last_played"), "movie_id"], "slot"
    )

    start_ms = F.unix_millis(F.lit(datetime.combine(run_date, time(), timezone.utc)))
    offset_ms = (F.col("slot") - 1) * (1000 // REQUESTS_PER_SECOND)
    return queue.withColumn("due_at", F.timestamp_millis(start_ms + offset_ms))


def preview_fetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Return the fetch worklist that would be written."""
    warehouse = WorkingCopy(spark, root)
    build_fetch_worklist(warehouse)
    return warehouse.read(FETCH_WORKLIST)


def preview_retry_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Return the retry worklist that would be written."""
    warehouse = WorkingCopy(spark, root)
    build_retry_worklist(warehouse, warehouse.read(API_RESPONSES))
    return warehouse.read(RETRY_WORKLIST)
