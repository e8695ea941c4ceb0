"""Streaming jobs that load listings and reviews as API responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marquee.bookkeeping import QUARANTINED_RESPONSES, LISTING_LOG, REVIEW_VERSIONS
from marquee.operators.entries import get_valid_rows
from marquee.operators.listings import extract_snapshots
from marquee.operators.ranking import max_by_key
from marquee.operators.responses import (
    RECENCY,
    filter_invalid,
    decode,
    collect_fetch_dates,
    filter_valid,
    get_latest_responses,
    validate_and_deduplicate,
)
from marquee.operators.reviews import filter_with_results
from marquee.plans.reviews import upsert_reviews
from marquee.schema import (
    API_RESPONSES,
    MOVIE,
    NOW_PLAYING,
    REVIEWS,
    TRACKED_COUNTRY_LIST,
)
from marquee.session import run_concurrently
from marquee.sources.scratch import Scratch, staged
from marquee.sources.service import LISTINGS, REVIEW_MAPPING, REVIEW_PAGES
from marquee.sources.warehouse import Warehouse, WorkingCopy, job
from marquee.streaming.runner import replay


@job
def stream_listings(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Keep the snapshots up to date and quarantine invalid listing responses.

    A newer response supersedes an older one's entries, which can reinstate an entry from another
    page. Each micro-batch therefore rebuilds the affected days, and no others, from the listing log.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staged(validate_and_deduplicate(batch_df, [LISTINGS])) as validated_df:
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.insert_new(
                    QUARANTINED_RESPONSES,
                    filter_invalid(validated_df),
                    collect_fetch_dates(validated_df),
                ),
                lambda: rebuild_snapshots(filter_valid(validated_df)),
            )

    def rebuild_snapshots(valid_df: DataFrame) -> None:
        days = collect_fetch_dates(valid_df)
        if not days:
            return
        # Duplicate log entries are harmless because only the latest response per request is used.
        warehouse.append(LISTING_LOG, valid_df)
        latest_df = get_latest_responses(warehouse.read(LISTING_LOG, days))
        snapshots_df = extract_snapshots(
            latest_df, warehouse.read(TRACKED_COUNTRY_LIST)
        )
        warehouse.replace_partitions(NOW_PLAYING, snapshots_df, clear=days)

    return responses.filter(
        F.col("endpoint") == LISTINGS.name
    ).writeStream.foreachBatch(process_batch)


def _get_latest_reviews(pages_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Return the latest record for each review of a known movie, with its page's version columns."""
    matched_pages_df = filter_with_results(pages_df).join(
        movies_df, "movie_id", "left_semi"
    )
    reviews_df = get_valid_rows(matched_pages_df, REVIEW_MAPPING).select(
        *REVIEWS.columns, *RECENCY, "entry_no"
    )
    return max_by_key(reviews_df, REVIEWS.key, *RECENCY, -F.col("entry_no"))


def _drop_stale_reviews(reviews_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Drop reviews for which a newer version has already been applied.

    Equal versions are kept, so a retry can complete a batch that failed between its two writes.
    """
    key = list(REVIEWS.key)
    version = F.struct(*RECENCY)
    applied_df = versions_df.select(*key, version.alias("applied"))
    stale_df = reviews_df.join(applied_df, key).filter(version < F.col("applied"))
    return reviews_df.join(stale_df, key, "left_anti")


@job
def stream_reviews(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Upsert reviews of known movies, never overwriting a newer version with an older one."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            reviews_df = scratch.save(
                _get_latest_reviews(batch_df, warehouse.read(MOVIE))
            )
            if warehouse.exists(REVIEW_VERSIONS):
                reviews_df = scratch.save(
                    _drop_stale_reviews(reviews_df, warehouse.read(REVIEW_VERSIONS))
                )
            run_concurrently(
                warehouse.spark,
                lambda: upsert_reviews(warehouse, reviews_df),
                lambda: warehouse.merge(REVIEW_VERSIONS, reviews_df),
            )

    return filter_valid(decode(responses, [REVIEW_PAGES])).writeStream.foreachBatch(
        process_batch
    )


def replay_listings(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored API responses into an empty snapshot table and return the result."""
    warehouse = WorkingCopy(spark, root)
    warehouse.overwrite(NOW_PLAYING, warehouse.empty(NOW_PLAYING))
    replay(stream_listings, warehouse, API_RESPONSES)
    return warehouse.read(NOW_PLAYING)


def replay_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored API responses and return the updated reviews table."""
    with WorkingCopy(spark, root).copying_ahead(REVIEWS) as warehouse:
        replay(stream_reviews, warehouse, API_RESPONSES)
    return warehouse.read(REVIEWS)
