"""Shared helpers for reading and filtering the snapshots used by reports.

Joins here and in the reports have no broadcast hints. Spark broadcasts a lookup table when its
measured size allows, and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import year_month
from marquee.operators.listings import with_country_code
from marquee.schema import MOVIE, NOW_PLAYING, TRACKED_COUNTRY_LIST
from marquee.sources.warehouse import Warehouse

COUNTRY_DAY = ["country_code", "now_playing_date"]
COUNTRY_MONTH = ["year_month", "country_code"]


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Filter to rows whose columns equal the given values. Filters set to None are ignored."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def read_tracked_snapshots(
    warehouse: Warehouse, country: str | None = None, day: date | None = None
) -> DataFrame:
    """Read tracked countries' snapshots with `country_code`, optionally for one country or day."""
    snapshots = warehouse.read(NOW_PLAYING, None if day is None else [day])
    countries = filter_by_values(
        warehouse.read(TRACKED_COUNTRY_LIST), country_code=country
    )
    return with_country_code(snapshots, countries)


def filter_to_stored_movies(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keep rows with a match in the movie table. Snapshots and genres load before their movie."""
    return df.join(warehouse.read(MOVIE), "movie_id", "left_semi")


def aggregate_monthly_listings(warehouse: Warehouse) -> DataFrame:
    """Count snapshots as `listing_days` per month, tracked country code and movie."""
    month = year_month("now_playing_date").alias("year_month")
    grouped = read_tracked_snapshots(warehouse).groupBy(
        month, "country_code", "movie_id"
    )
    return grouped.agg(F.count("*").alias("listing_days"))
