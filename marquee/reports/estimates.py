"""Approximate metrics from mergeable sketches, where exact results need a much larger shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.dates import year_month
from marquee.operators.skew import prepare_for_skew_join
from marquee.reports.scope import (
    COUNTRY_DAY,
    filter_to_stored_movies,
    read_tracked_snapshots,
)
from marquee.schema import REVIEWS
from marquee.sources.warehouse import Warehouse

# 2^14 HyperLogLog registers take at most 16 kB and give a standard error of 0.8%. That keeps the
# worst of millions of estimates within 5%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_rolling_movie_counts(
    spark: SparkSession, root: str, days: int = 28
) -> DataFrame:
    """Estimate distinct movies per country and listing date over a trailing window of `days`."""
    snapshots = read_tracked_snapshots(Warehouse(spark, root)).groupBy(*COUNTRY_DAY)
    daily_sketches = snapshots.agg(
        F.hll_sketch_agg("movie_id", _REGISTER_BITS).alias("movies")
    )
    # The window input has one sketch per country and calendar day.
    window = Window.partitionBy("country_code").orderBy(F.unix_date("now_playing_date"))
    rolling_sketch = F.hll_union_agg("movies").over(window.rangeBetween(1 - days, 0))
    return daily_sketches.select(
        *COUNTRY_DAY, F.hll_sketch_estimate(rolling_sketch).alias(f"movies_{days}d")
    )


def approx_reviewer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the number of distinct reviewers of the movies playing per country and day.

    Authors are pre-aggregated into one sketch per movie to avoid fan-out in the snapshot join.
    """
    warehouse = Warehouse(spark, root)
    reviews = warehouse.read(REVIEWS).filter(F.col("author").isNotNull())
    # Hash the author first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), _REGISTER_BITS).alias("sketch")
    movies = prepare_for_skew_join(
        filter_to_stored_movies(reviews.groupBy("movie_id").agg(sketch), warehouse)
    )
    by_country_day = (
        read_tracked_snapshots(warehouse).join(movies, "movie_id").groupBy(*COUNTRY_DAY)
    )
    return by_country_day.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors")
    )


def approx_popularity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the median and upper quantiles of popularity per month and country."""
    snapshots = read_tracked_snapshots(Warehouse(spark, root)).filter(
        F.col("popularity").isNotNull()
    )
    month = year_month("now_playing_date").alias("year_month")
    quantiles = F.percentile_approx(
        "popularity", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return snapshots.groupBy(month, "country_code").agg(
        F.count("*").alias("snapshot_rows"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
