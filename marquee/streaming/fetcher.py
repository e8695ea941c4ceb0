"""Streaming jobs that drive and monitor the fetcher.

Responses can arrive arbitrarily late, so the state of these streams can never expire. It is stored
in warehouse tables rather than executor memory, and each micro-batch reads only the daily
partitions that it affects.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marquee.bookkeeping import (
    FETCH_HEALTH,
    FETCH_LOG,
    NEW_MOVIE_REQUESTS,
    PAIRING_LOG,
    READY_MOVIES,
)
from marquee.functions.dates import (
    SECONDS_PER_HOUR,
    period_number,
    period_start,
    utc_date,
)
from marquee.operators.entries import get_valid_rows
from marquee.operators.listings import filter_tracked_countries
from marquee.operators.requests import build_movie_requests
from marquee.operators.responses import decode, filter_valid
from marquee.operators.skew import salted_join
from marquee.schema import API_RESPONSES, MOVIE, TRACKED_COUNTRY_LIST, Table
from marquee.sources.scratch import Scratch, staged
from marquee.sources.service import (
    CREDITS,
    DETAILS,
    LISTINGS,
    LISTING_MAPPING,
    REQUESTS_PER_SECOND,
)
from marquee.sources.warehouse import (
    Warehouse,
    WorkingCopy,
    collect_partition_values,
    job,
)
from marquee.streaming.runner import replay

# Details and credits responses are paired if they were fetched at most this many seconds apart.
PAIRING_WINDOW_SECONDS = 2 * SECONDS_PER_HOUR


def _to_log_entries(responses: DataFrame, log_table: Table) -> DataFrame:
    return responses.withColumn("day", utc_date("fetched_at")).select(
        *log_table.columns
    )


@job
def stream_new_movie_requests(
    warehouse: Warehouse, responses: DataFrame
) -> DataStreamWriter:
    """Request details and credits once for each new movie, as soon as it appears in a listing."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        tracked_df = filter_tracked_countries(
            batch_df, warehouse.read(TRACKED_COUNTRY_LIST)
        )
        movie_ids_df = tracked_df.select("movie_id").distinct()
        new_movies_df = movie_ids_df.join(
            warehouse.read(MOVIE), "movie_id", "left_anti"
        )
        warehouse.insert_new(
            NEW_MOVIE_REQUESTS, build_movie_requests(new_movies_df, [DETAILS, CREDITS])
        )

    listings_df = get_valid_rows(
        filter_valid(decode(responses, [LISTINGS])), LISTING_MAPPING
    )
    return listings_df.select("country_code", "movie_id").writeStream.foreachBatch(
        process_batch
    )


def pair_responses(
    new_df: DataFrame, seen_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return details/credits pairs within the pairing window where at least one response is new.

    Timestamps are binned by the window length, so each response is joined only to responses for the
    same movie in its own bin and the two adjacent bins. `seen_df` must include the new responses.
    """

    def build_join_side(
        responses: DataFrame, alias: str, bin_col: Column, endpoint_col: Column
    ) -> DataFrame:
        response = F.struct("response_id", "fetched_at").alias(alias)
        return responses.select(
            "movie_id", bin_col.alias("slot"), endpoint_col.alias("sought"), response
        )

    time_bin = period_number("fetched_at", PAIRING_WINDOW_SECONDS)
    is_details = F.col("endpoint") == DETAILS.name
    partner_endpoint = F.when(is_details, CREDITS.name).otherwise(DETAILS.name)
    probe_df = build_join_side(
        new_df,
        "own",
        F.explode(F.sequence(time_bin - 1, time_bin + 1)),
        partner_endpoint,
    )
    # New details already match new credits, so exclude them here to avoid duplicate pairs.
    candidates_df = seen_df.join(new_df.filter(is_details), "response_id", "left_anti")
    partners_df = build_join_side(candidates_df, "partner", time_bin, F.col("endpoint"))
    joined_df = salted_join(
        partners_df, probe_df, ["movie_id", "slot", "sought"], scratch.save
    )

    probe = F.col("own")
    partner = F.col("partner")
    partner_is_credits = F.col("sought") == CREDITS.name
    gap_micros = F.abs(
        F.unix_micros(probe.fetched_at) - F.unix_micros(partner.fetched_at)
    )
    return joined_df.filter(gap_micros <= PAIRING_WINDOW_SECONDS * 1_000_000).select(
        F.when(partner_is_credits, probe)
        .otherwise(partner)
        .response_id.alias("details_response_id"),
        F.when(partner_is_credits, partner)
        .otherwise(probe)
        .response_id.alias("credits_response_id"),
        "movie_id",
        F.greatest(probe.fetched_at, partner.fetched_at).alias("ready_at"),
    )


@job
def stream_ready_movies(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Record each pair of valid details and credits responses from which a movie can be loaded."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            new_df = scratch.save(batch_df.distinct())
            days = collect_partition_values(new_df, "day")
            window_days = {
                day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)
            }
            warehouse.insert_new(PAIRING_LOG, new_df, days)
            seen_df = warehouse.read(PAIRING_LOG, window_days)
            pairs_df = pair_responses(new_df, seen_df, scratch).withColumn(
                "day", utc_date("ready_at")
            )
            warehouse.insert_new(READY_MOVIES, pairs_df, window_days)

    valid_df = filter_valid(decode(responses, [DETAILS, CREDITS])).filter(
        F.col("movie_id").isNotNull()
    )
    return _to_log_entries(valid_df, PAIRING_LOG).writeStream.foreachBatch(
        process_batch
    )


def aggregate_hourly_health(fetch_log_df: DataFrame) -> DataFrame:
    """Count responses, failures and rate limit violations per UTC hour from the fetch log."""
    per_second_df = fetch_log_df.groupBy(
        "day", period_start("fetched_at", 1).alias("second")
    ).agg(F.count("*").alias("count"), F.count_if("is_bad").alias("bad"))
    return per_second_df.groupBy(
        "day", period_start("second", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        F.sum("count").alias("responses"),
        F.sum("bad").alias("bad_responses"),
        F.max("count").alias("peak_per_second"),
        F.count_if(F.col("count") > REQUESTS_PER_SECOND).alias("seconds_over_limit"),
    )


@job
def stream_fetch_health(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Keep the fetcher's hourly health metrics up to date."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staged(batch_df.distinct()) as new_df:
            days = collect_partition_values(new_df, "day")
            warehouse.insert_new(FETCH_LOG, new_df, days)
        fetch_log_df = warehouse.read(FETCH_LOG, days)
        warehouse.replace_partitions(
            FETCH_HEALTH, aggregate_hourly_health(fetch_log_df)
        )

    flagged_df = decode(responses).withColumn("is_bad", F.col("reason").isNotNull())
    return _to_log_entries(flagged_df, FETCH_LOG).writeStream.foreachBatch(
        process_batch
    )


def replay_new_movie_requests(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored API responses and return the generated requests."""
    warehouse = WorkingCopy(spark, root)
    replay(stream_new_movie_requests, warehouse, API_RESPONSES)
    return warehouse.read_or_empty(NEW_MOVIE_REQUESTS)


def replay_ready_movies(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored API responses and return the details/credits pairs."""
    warehouse = WorkingCopy(spark, root)
    replay(stream_ready_movies, warehouse, API_RESPONSES)
    return warehouse.read_or_empty(READY_MOVIES).drop("day")


def replay_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored API responses and return the hourly health metrics."""
    warehouse = WorkingCopy(spark, root)
    replay(stream_fetch_health, warehouse, API_RESPONSES)
    return warehouse.read_or_empty(FETCH_HEALTH).drop("day")
