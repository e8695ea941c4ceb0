"""Jobs that load daily snapshots and movie genres from listing responses."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.bookkeeping import UNANSWERED_LISTINGS
from marquee.operators.listings import (
    find_changed_genre_sets,
    get_latest_genre_sets,
    extract_snapshots,
    find_countries_without_listings,
)
from marquee.operators.responses import decode_latest_responses, collect_fetch_dates
from marquee.plans.quarantine import verified_answers
from marquee.schema import API_RESPONSES, GENRE, NOW_PLAYING, TRACKED_COUNTRY_LIST
from marquee.session import run_concurrently
from marquee.sources.scratch import checkpointed, staged
from marquee.sources.service import LISTINGS, LISTING_MAPPING
from marquee.sources.warehouse import Warehouse, WorkingCopy, job


def record_missing_listings(
    warehouse: Warehouse, valid_responses: DataFrame, fetch_dates: Collection[date]
) -> None:
    """Record the tracked countries that have no valid listing on each of the given dates."""
    missing_listings = find_countries_without_listings(
        valid_responses, warehouse.read(TRACKED_COUNTRY_LIST), fetch_dates
    )
    warehouse.replace_partitions(
        UNANSWERED_LISTINGS, missing_listings, clear=fetch_dates
    )


def replace_genre_sets(warehouse: Warehouse, genres: DataFrame) -> None:
    """Replace each movie's genres from distinct (movie, genre) pairs, skipping unchanged sets."""
    with staged(genres) as incoming:
        warehouse.merge(
            GENRE,
            find_changed_genre_sets(incoming, warehouse.read(GENRE)),
            on=["movie_id"],
        )


def replace_genres(warehouse: Warehouse, valid_responses: DataFrame) -> None:
    """Replace the genres of each movie listed with any, since a listing contains the full set."""
    replace_genre_sets(
        warehouse,
        get_latest_genre_sets(valid_responses, warehouse.read(TRACKED_COUNTRY_LIST)),
    )


@job
def load_listings(warehouse: Warehouse, responses: DataFrame) -> None:
    """Overwrite the snapshots for each date with a listing response, so reruns are idempotent."""
    with verified_answers(warehouse, responses, [LISTING_MAPPING]) as valid_responses:
        fetch_dates = collect_fetch_dates(valid_responses)
        if not fetch_dates:
            return
        snapshots = extract_snapshots(
            valid_responses, warehouse.read(TRACKED_COUNTRY_LIST)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(
                NOW_PLAYING, snapshots, clear=fetch_dates
            ),
            lambda: record_missing_listings(warehouse, valid_responses, fetch_dates),
        )


@job
def merge_movie_genres(warehouse: Warehouse, responses: DataFrame, since: date) -> None:
    """Update movie genres from the listings fetched on or after `since`."""
    recent_responses = responses.filter(F.col("fetch_date") >= since)
    replace_genres(warehouse, decode_latest_responses(recent_responses, LISTINGS))


@job
def backfill_late_listings(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Backfill past dates on which a country has no snapshot, and return the inserted rows.

    Existing rows, including genres, are not modified, so late data never overwrites newer data.
    """
    existing_snapshots = warehouse.read(NOW_PLAYING)
    latest_date = existing_snapshots.agg(F.max("now_playing_date")).first()[0]
    late_responses = responses.filter(F.col("fetch_date") < F.lit(latest_date))
    snapshots = extract_snapshots(
        decode_latest_responses(late_responses, LISTINGS),
        warehouse.read(TRACKED_COUNTRY_LIST),
    )

    join_keys = ["country_id", "now_playing_date"]
    existing_on_late_dates = existing_snapshots.filter(
        F.col("now_playing_date").isin(collect_fetch_dates(late_responses))
    )
    existing_keys = existing_on_late_dates.select(*join_keys).distinct()
    new_snapshots = checkpointed(snapshots.join(existing_keys, join_keys, "left_anti"))
    warehouse.append(NOW_PLAYING, new_snapshots)
    return new_snapshots.select(*NOW_PLAYING.columns)


def preview_load_listings(spark: SparkSession, root: str) -> DataFrame:
    """Return the snapshot table as it would be after loading all landed listings."""
    with WorkingCopy(spark, root).copying_ahead(NOW_PLAYING) as warehouse:
        load_listings(warehouse, warehouse.read(API_RESPONSES))
    return warehouse.read(NOW_PLAYING)


def preview_merge_movie_genres(
    spark: SparkSession, root: str, since: date
) -> DataFrame:
    """Return the genre table as it would be after merging in the genres from the listings."""
    with WorkingCopy(spark, root).copying_ahead(GENRE) as warehouse:
        merge_movie_genres(warehouse, warehouse.read(API_RESPONSES), since)
    return warehouse.read(GENRE)


def preview_backfill_late_listings(spark: SparkSession, root: str) -> DataFrame:
    """Return the snapshot rows that a backfill would insert."""
    with WorkingCopy(spark, root).copying_ahead(NOW_PLAYING) as warehouse:
        return backfill_late_listings(warehouse, warehouse.read(API_RESPONSES))
