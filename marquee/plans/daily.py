"""The daily load, for a single date or as a backfill after an outage.

Each run uses the API responses fetched for its date. It overwrites that date's snapshots, replaces
the genres of the listed movies, inserts the missing movies whose data is complete, and upserts the
reviews of the movies stored as of that date. Every write is idempotent, so a run that fails at
any point can be recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.audits.inventory import ROW_COUNTS, movie_inventory
from marquee.bookkeeping import PLANNED_ARRIVALS
from marquee.operators.arrivals import plan_movie_arrivals
from marquee.operators.columns import union_all
from marquee.operators.entries import get_latest_rows
from marquee.operators.listings import extract_snapshots
from marquee.operators.responses import collect_fetch_dates
from marquee.operators.reviews import extract_review_changes
from marquee.plans.listings import replace_genres, record_missing_listings
from marquee.plans.monthly import Period, store_monthly_counts
from marquee.plans.quarantine import verified_answers
from marquee.plans.sightings import read_missing_movie_dates, write_missing_movie_dates
from marquee.plans.worklists import write_fetch_worklist
from marquee.schema import (
    API_RESPONSES,
    DAILY_TABLES,
    MONTHLY_COUNTS,
    MOVIE,
    NOW_PLAYING,
    REVIEWS,
    TRACKED_COUNTRY_LIST,
)
from marquee.session import alongside, run_concurrently
from marquee.sources.scratch import checkpointed
from marquee.sources.service import (
    CAST_MAPPING,
    COMPANY_MAPPING,
    CREW_MAPPING,
    MOVIE_MAPPING,
    TableMapping,
)
from marquee.sources.warehouse import Warehouse, WorkingCopy, job


def _materialize_arrivals(
    warehouse: Warehouse, arrivals: DataFrame, run_dates: Collection[date]
) -> DataFrame:
    """Materialize the planned arrivals before any write changes the set of missing movies.

    A multi-day plan depends on snapshots that the load overwrites, so it is persisted to a table
    for reuse after a restart.
    """
    if len(run_dates) == 1:
        return checkpointed(arrivals)
    date_range = {"first_day": F.lit(min(run_dates)), "last_day": F.lit(max(run_dates))}
    matches_date_range = F.struct(*date_range) == F.struct(*date_range.values())
    if warehouse.read_or_empty(PLANNED_ARRIVALS).filter(matches_date_range).isEmpty():
        warehouse.overwrite(PLANNED_ARRIVALS, arrivals.withColumns(date_range))
    return checkpointed(warehouse.read(PLANNED_ARRIVALS))


def load_days(
    warehouse: Warehouse, responses: DataFrame, run_dates: Collection[date]
) -> DataFrame:
    """Load the dates as if each had been run in order, but write each table only once.

    Returns:
        The `movie_id` and `added_on` date of each inserted movie.
    """
    if not run_dates:
        return warehouse.empty(PLANNED_ARRIVALS).select("movie_id", "added_on")

    batch_responses = responses.filter(F.col("fetch_date").isin(*run_dates))
    with (
        alongside(
            warehouse.spark, lambda: checkpointed(read_missing_movie_dates(warehouse))
        ) as (history_future,),
        verified_answers(warehouse, batch_responses, days=run_dates) as valid_responses,
    ):
        snapshots = extract_snapshots(
            valid_responses, warehouse.read(TRACKED_COUNTRY_LIST)
        )
        history = history_future.result()
        existing_ids = warehouse.read(MOVIE).select("movie_id")
        arrivals = plan_movie_arrivals(
            valid_responses, run_dates, history, snapshots, existing_ids
        )
        arrivals = _materialize_arrivals(warehouse, arrivals, run_dates)
        new_movies = arrivals.filter("added_on IS NOT NULL").select(
            "movie_id", "added_on"
        )
        still_missing = arrivals.filter("added_on IS NULL AND has_played")
        all_movies = existing_ids.join(new_movies, "movie_id", "full")
        new_movie_keys = new_movies.withColumnRenamed("added_on", "fetch_date")
        new_movie_responses = valid_responses.join(
            new_movie_keys, new_movie_keys.columns, "left_semi"
        )

        def replace_snapshots() -> None:
            warehouse.replace_partitions(NOW_PLAYING, snapshots, clear=run_dates)
            retained_history = history.filter(
                ~F.col("now_playing_date").isin(*run_dates)
            )
            written_snapshots = warehouse.read(NOW_PLAYING, run_dates)
            write_missing_movie_dates(
                warehouse,
                union_all([retained_history, written_snapshots]),
                existing_ids,
            )

        def insert_new_rows(mapping: TableMapping) -> None:
            warehouse.insert_new(
                mapping.table, get_latest_rows(new_movie_responses, mapping)
            )

        def refresh_reviews() -> None:
            changes = extract_review_changes(
                valid_responses, warehouse.read(REVIEWS), all_movies
            )
            warehouse.merge(
                REVIEWS, changes.filter("added_on IS NULL OR added_on <= fetch_date")
            )

        run_concurrently(
            warehouse.spark,
            replace_snapshots,
            lambda: record_missing_listings(warehouse, valid_responses, run_dates),
            lambda: replace_genres(warehouse, valid_responses),
            lambda: insert_new_rows(COMPANY_MAPPING),
            lambda: insert_new_rows(CAST_MAPPING),
            lambda: insert_new_rows(CREW_MAPPING),
            refresh_reviews,
            lambda: write_fetch_worklist(warehouse, still_missing, all_movies),
        )
        # Existing movies are never reprocessed, so insert movies only after all their child rows.
        insert_new_rows(MOVIE_MAPPING)
    return new_movies


@job
def run_daily(
    warehouse: Warehouse,
    responses: DataFrame,
    run_date: date,
    period: Period = "previous_month",
) -> None:
    """Run the scheduled daily load, then update the monthly counts on the first of the month."""
    load_days(warehouse, responses, [run_date])
    if run_date.day == 1:
        store_monthly_counts(warehouse, run_date, period)


@job
def catch_up(
    warehouse: Warehouse,
    responses: DataFrame,
    first_date: date,
    period: Period = "previous_month",
) -> DataFrame:
    """Backfill every date on or after `first_date` that has responses.

    An interrupted backfill is completed from its saved plan before any newer dates are loaded.

    Returns:
        The inserted movies, each with the date of the daily run that would have inserted it.
    """
    run_dates = collect_fetch_dates(responses.filter(F.col("fetch_date") >= first_date))
    saved_plan = warehouse.read_or_empty(PLANNED_ARRIVALS).first()
    resumed_dates = [
        day for day in run_dates if saved_plan and day <= saved_plan.last_day
    ]
    new_movie_dfs = [
        load_days(warehouse, responses, batch)
        for batch in (resumed_dates, run_dates[len(resumed_dates) :])
    ]
    # Check every calendar date: a month still needs its counts if the next one has no responses.
    for ordinal in range(
        first_date.toordinal(), max(run_dates, default=date.min).toordinal() + 1
    ):
        if (day := date.fromordinal(ordinal)).day == 1:
            store_monthly_counts(warehouse, day, period)
    warehouse.overwrite(PLANNED_ARRIVALS, warehouse.empty(PLANNED_ARRIVALS))
    return union_all(new_movie_dfs)


def preview_daily_load(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Return the per-movie inventory as it would be after one daily run."""
    with WorkingCopy(spark, root).copying_ahead(*DAILY_TABLES) as warehouse:
        run_daily(warehouse, warehouse.read(API_RESPONSES), run_date)
    return movie_inventory(warehouse)


def preview_catch_up(spark: SparkSession, root: str, first_date: date) -> DataFrame:
    """Return the movies that a backfill would insert, with the resulting row counts for each."""
    with WorkingCopy(spark, root).copying_ahead(*DAILY_TABLES) as warehouse:
        new_movies = catch_up(warehouse, warehouse.read(API_RESPONSES), first_date)
    inventory = new_movies.join(movie_inventory(warehouse), "movie_id")
    return inventory.select("movie_id", "added_on", "title", *ROW_COUNTS)


def preview_month_start(spark: SparkSession, root: str, month_start: date) -> DataFrame:
    """Return the monthly counts after running the day before `month_start`, then that date."""
    with WorkingCopy(spark, root).copying_ahead(*DAILY_TABLES) as warehouse:
        for run_date in (month_start - timedelta(days=1), month_start):
            run_daily(warehouse, warehouse.read(API_RESPONSES), run_date)
    return warehouse.read_or_empty(MONTHLY_COUNTS)
