"""Monthly aggregate of the number of distinct movies that played in each country."""

from __future__ import annotations

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.listings import count_monthly_movies
from marquee.schema import MONTHLY_COUNTS, NOW_PLAYING, TRACKED_COUNTRY_LIST
from marquee.sources.warehouse import Warehouse, WorkingCopy, job

Period = Literal["previous_month", "current_month"]


@job
def store_monthly_counts(
    warehouse: Warehouse, run_date: date, period: Period = "previous_month"
) -> None:
    """Overwrite the counts for the month before `run_date`, or for the current month to date."""
    end_date_by_period = {
        "previous_month": run_date.replace(day=1) - timedelta(days=1),
        "current_month": run_date,
    }
    end_date = end_date_by_period[period]
    dates = [end_date.replace(day=day) for day in range(1, end_date.day + 1)]
    snapshots = warehouse.read(NOW_PLAYING, dates)
    counts = count_monthly_movies(snapshots, warehouse.read(TRACKED_COUNTRY_LIST))
    year_month = end_date.year * 100 + end_date.month
    warehouse.replace_partitions(MONTHLY_COUNTS, counts, clear=[year_month])


@job
def rebuild_monthly_counts(warehouse: Warehouse) -> None:
    """Overwrite the counts for every month that has snapshots, leaving other months unchanged."""
    counts = count_monthly_movies(
        warehouse.read(NOW_PLAYING), warehouse.read(TRACKED_COUNTRY_LIST)
    )
    warehouse.replace_partitions(MONTHLY_COUNTS, counts)


def preview_rebuild_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return the monthly counts table as it would be after a rebuild from the full history."""
    warehouse = WorkingCopy(spark, root)
    rebuild_monthly_counts(warehouse)
    return warehouse.read(MONTHLY_COUNTS)
