"""Recovery drill: crash the daily load on a working copy, rerun it, and compare row counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.audits.inventory import table_sizes
from marquee.plans.daily import run_daily
from marquee.schema import API_RESPONSES, DAILY_TABLES, MOVIE, Table
from marquee.sources.warehouse import WorkingCopy


class DrillCrash(Exception):
    """The failure injected by a recovery drill."""


class CrashingCopy(WorkingCopy):
    """A working copy that raises `DrillCrash` just before a job modifies the given table."""

    def __init__(self, spark: SparkSession, origin: str, crash_before: str):
        super().__init__(spark, origin)
        self.crash_before = crash_before

    def _before_change(self, table: Table) -> None:
        if table.name == self.crash_before:
            raise DrillCrash(table.name)
        super()._before_change(table)


def crash_and_restart(
    spark: SparkSession, root: str, run_date: date, crash_before: str
) -> WorkingCopy:
    """Crash the daily load just before it writes a table, rerun it, and return the working copy.

    The only state shared between the two runs is the files written by the first.
    """
    crashing_copy = CrashingCopy(spark, root, crash_before)
    try:
        with crashing_copy.copying_ahead(*DAILY_TABLES):
            run_daily(crashing_copy, crashing_copy.read(API_RESPONSES), run_date)
    except DrillCrash:
        restarted_copy = WorkingCopy(spark, root, crashing_copy.root)
    else:
        raise ValueError(f"the daily load does not change a table named {crash_before}")
    run_daily(restarted_copy, restarted_copy.read(API_RESPONSES), run_date)
    return restarted_copy


def restart_drill(
    spark: SparkSession,
    root: str,
    run_date: date,
    crash_before: str = MOVIE.name,
) -> DataFrame:
    """Return each table's size before the crashed run and after the recovery run.

    By default the failure is injected at the worst point: after the new movies' companies and
    credits are written, but before the movies themselves are.
    """
    warehouse = crash_and_restart(spark, root, run_date, crash_before)
    sizes_before = table_sizes(warehouse.origin).toDF(
        "table_name", "rows_before", "movies_before"
    )
    sizes_after = table_sizes(warehouse).toDF(
        "table_name", "rows_after", "movies_after"
    )
    return sizes_before.join(sizes_after, "table_name").drop("movies_before")
