"""Reports on now-playing listings by country and date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.overlap import count_shared_movies
from marquee.reports.scope import (
    COUNTRY_DAY,
    aggregate_monthly_listings,
    read_tracked_snapshots,
)
from marquee.schema import MOVIE, NOW_PLAYING
from marquee.sources.scratch import checkpointed
from marquee.sources.warehouse import Warehouse


def movies_playing(
    spark: SparkSession,
    root: str,
    country: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the distinct titles playing per country and day."""
    warehouse = Warehouse(spark, root)
    playing = read_tracked_snapshots(warehouse, country, day).join(
        warehouse.read(MOVIE), "movie_id"
    )
    return playing.select(*COUNTRY_DAY, "title").distinct()


def theatrical_runs(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per consecutive run of a movie in a country.

    Only days on which the country has snapshots count, so a failed load doesn't end a run.
    """
    snapshots = Warehouse(spark, root).read(NOW_PLAYING)
    join_keys = ["country_id", "now_playing_date"]
    day = F.col("now_playing_date")

    # Both windows have at most one row per calendar day in each partition.
    country_window = Window.partitionBy("country_id").orderBy(day)
    movie_country_window = Window.partitionBy("movie_id", "country_id").orderBy(day)
    loaded_days = (
        snapshots.select(*join_keys)
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(country_window),
                "is_last": F.lead(day).over(country_window).isNull(),
            }
        )
    )
    numbered = snapshots.join(checkpointed(loaded_days), join_keys)
    # Gaps and islands: the row number difference is constant until the movie misses a loaded day.
    runs = numbered.withColumn(
        "run", F.col("day_no") - F.row_number().over(movie_country_window)
    )
    summary = runs.groupBy("movie_id", "country_id", "run").agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count("*").alias("days_listed"),
        F.max("popularity").alias("peak_popularity"),
        F.bool_or("is_last").alias("still_playing"),
    )
    return summary.drop("run")


def listing_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Count the movies added, retained and dropped since each country's previous listing."""
    day = F.col("now_playing_date")
    # Both windows have at most one row per calendar day in each partition.
    country_window = Window.partitionBy("country_id").orderBy(day)
    movie_country_window = Window.partitionBy("movie_id", "country_id").orderBy(day)

    snapshots = Warehouse(spark, root).read(NOW_PLAYING)
    with_last_listed = snapshots.withColumn(
        "last_listed", F.lag(day).over(movie_country_window)
    )
    cohorts = with_last_listed.groupBy("country_id", day, "last_listed").count()
    # Only the most recently listed cohort can have been in the previous listing.
    listings = cohorts.groupBy("country_id", day).agg(
        F.sum("count").alias("listed"),
        F.max("last_listed").alias("newest_cohort"),
        F.max_by("count", "last_listed").alias("cohort_size"),
    )
    previous_date = F.lag(day).over(country_window)
    retained = F.when(
        F.col("newest_cohort") == previous_date, F.col("cohort_size")
    ).otherwise(0)
    return listings.select(
        "country_id",
        day,
        previous_date.alias("previous_date"),
        (F.col("listed") - retained).alias("arrived"),
        retained.alias("stayed"),
        (F.lag("listed", default=0).over(country_window) - retained).alias("departed"),
    )


def opening_lag_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each country's lag in days behind a movie's first opening in any tracked country."""
    by_movie_country = read_tracked_snapshots(Warehouse(spark, root)).groupBy(
        "movie_id", "country_code"
    )
    openings = by_movie_country.agg(F.min("now_playing_date").alias("opening"))
    # Each window partition has at most one row per tracked country code.
    first_opening = F.min("opening").over(Window.partitionBy("movie_id"))
    lags = openings.withColumn("lag", F.datediff("opening", first_opening))
    return lags.groupBy("country_code").agg(
        F.count("*").alias("movie_count"),
        F.count_if(F.col("lag") == 0).alias("opened_first"),
        F.avg("lag").alias("mean_lag"),
        # The exact median keeps one counter per distinct lag rather than buffering the rows.
        F.median("lag").alias("median_lag"),
        F.max("lag").alias("max_lag"),
    )


def country_listing_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Compute the Jaccard similarity of the movies played, per month and country pair."""
    pairs = count_shared_movies(
        aggregate_monthly_listings(Warehouse(spark, root)),
        "country_code",
        ["year_month"],
    )
    shared_count = F.col("movie_count")
    is_self_pair = F.col("country_a") == F.col("country_b")
    # A country's self-pair holds its total movie count.
    country_total = F.max(F.when(is_self_pair, shared_count))
    size_a = country_total.over(Window.partitionBy("year_month", "country_a"))
    size_b = country_total.over(Window.partitionBy("year_month", "country_b"))
    scored = pairs.withColumn(
        "similarity", shared_count / (size_a + size_b - shared_count)
    )
    return scored.filter(~is_self_pair).withColumnRenamed(
        "movie_count", "shared_movies"
    )
