"""Reports on the review authors of now-playing movies.

Reviews have no country or date, so a review counts for every country and day its movie plays.
A review ID that appears under several movies is counted once.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import top_ranked_per_group
from marquee.operators.skew import prepare_for_skew_join, salted_join
from marquee.reports.scope import (
    COUNTRY_DAY,
    filter_to_stored_movies,
    read_tracked_snapshots,
)
from marquee.schema import REVIEWS
from marquee.session import run_concurrently
from marquee.sources.scratch import checkpointed
from marquee.sources.warehouse import Warehouse


def count_author_reviews(reviews: DataFrame, playing_dates: DataFrame) -> DataFrame:
    """Compute the exact distinct `review_count` per author, country and day.

    A distinct count after joining reviews to snapshots would shuffle every review-snapshot pair.
    Instead, reviews are pre-aggregated per movie and the counts are summed. Only the few review
    IDs shared by several movies are carried through the join and deduplicated.

    Args:
        playing_dates: One row per `movie_id` and `country_code`, with the distinct `days` on which
            the movie played there. The array is exploded only after the join.
    """
    shared_ids = (
        reviews.groupBy("review_id").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    shared_id = F.when(F.col("uses").isNotNull(), F.col("review_id")).alias("shared_id")
    flagged = reviews.join(prepare_for_skew_join(shared_ids), "review_id", "left")
    counts = flagged.groupBy("movie_id", "author", shared_id).count()
    checkpoint_actions = (partial(checkpointed, df) for df in (counts, playing_dates))
    joined = salted_join(
        *run_concurrently(reviews.sparkSession, *checkpoint_actions), ["movie_id"]
    )

    group_keys = ["author", *COUNTRY_DAY]
    daily = joined.withColumn("now_playing_date", F.explode("days"))
    unshared = daily.filter("shared_id IS NULL").select(*group_keys, "count")
    shared = (
        daily.filter("shared_id IS NOT NULL")
        .select(*group_keys, "shared_id")
        .distinct()
    )
    partial_counts = unshared.union(shared.select(*group_keys, F.lit(1)))
    return partial_counts.groupBy(group_keys).agg(F.sum("count").alias("review_count"))


def _count_reviews_for_snapshots(
    warehouse: Warehouse, snapshots: DataFrame
) -> DataFrame:
    days = F.collect_set("now_playing_date").alias("days")
    playing_dates = snapshots.groupBy("movie_id", "country_code").agg(days)
    return count_author_reviews(
        warehouse.read(REVIEWS), filter_to_stored_movies(playing_dates, warehouse)
    )


def _count_daily_reviews(
    warehouse: Warehouse, country: str | None, day: date | None
) -> DataFrame:
    return _count_reviews_for_snapshots(
        warehouse, read_tracked_snapshots(warehouse, country, day)
    )


def review_authors(
    spark: SparkSession, root: str, country: str | None = None, day: date | None = None
) -> DataFrame:
    """Count each author's reviews of the movies playing per country and day."""
    counts = _count_daily_reviews(Warehouse(spark, root), country, day)
    ordered = counts.orderBy(F.desc("review_count"), "country_code")
    return ordered.withColumnRenamed("review_count", "count_country_reviews")


def top_review_authors(
    spark: SparkSession,
    root: str,
    top: int = 1,
    country: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the top authors by review count per country and day. Tied authors share a rank."""
    counts = _count_daily_reviews(Warehouse(spark, root), country, day)
    top_authors = top_ranked_per_group(
        counts, COUNTRY_DAY, "review_count", top, "author_rank"
    )
    review_count = F.col("review_count").alias("count_country_reviews")
    return top_authors.select(*COUNTRY_DAY, "author", review_count, "author_rank")


def top_review_authors_overall(
    spark: SparkSession, root: str, top: int = 10, country: str | None = None
) -> DataFrame:
    """Return the top authors by review count across all movies ever played in each country."""
    warehouse = Warehouse(spark, root)
    snapshots = read_tracked_snapshots(warehouse, country)
    # Use a constant date so the daily aggregation covers the full history.
    counts = _count_reviews_for_snapshots(
        warehouse, snapshots.withColumn("now_playing_date", F.lit(date.max))
    )
    top_authors = top_ranked_per_group(
        counts, ["country_code"], "review_count", top, "author_rank"
    )
    return top_authors.select("country_code", "author", "review_count", "author_rank")
