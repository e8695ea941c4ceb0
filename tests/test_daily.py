"""Tests for the daily load against a DuckDB reference that runs each day's steps sequentially."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from marquee import samples
from marquee.bookkeeping import (
    QUARANTINED_RESPONSES,
    FETCH_WORKLIST,
    UNANSWERED_LISTINGS,
    QUARANTINED_ENTRIES,
)
from marquee.operators.arrivals import plan_movie_arrivals
from marquee.operators.responses import filter_valid, validate_and_deduplicate
from marquee.plans import daily, drill
from marquee.plans.listings import backfill_late_listings
from marquee.plans.monthly import rebuild_monthly_counts, store_monthly_counts
from marquee.plans.repairs import repair_missing_credits
from marquee.plans.setup import import_tables
from marquee.plans.sightings import read_missing_movie_dates
from marquee.schema import (
    API_RESPONSES,
    CREW,
    DAILY_TABLES,
    GENRE,
    MONTHLY_COUNTS,
    MOVIE,
    MOVIE_CAST,
    NOW_PLAYING,
    REVIEWS,
    TRACKED_COUNTRY_LIST,
)
from marquee.sources.warehouse import Warehouse, WorkingCopy
from marquee.specs import load_spec
from tests.awkward import RUN_DATES
from tests.support import (
    DAY,
    assert_same_table,
    simulate_interrupted_swap,
    get_data_dir,
    connect_duckdb,
    list_part_files,
    make_df,
    make_listing_response,
    make_response,
    collect_rows,
)

DAILY_LOAD_SQL = f"""
DELETE FROM now_playing WHERE now_playing_date = getvariable('day');
INSERT INTO now_playing {load_spec("incoming_snapshots")};

CREATE OR REPLACE TABLE new_genres AS {load_spec("incoming_genres")};
DELETE FROM genre WHERE movie_id IN (SELECT movie_id FROM new_genres);
INSERT INTO genre FROM new_genres;

CREATE OR REPLACE TABLE new_movies AS {load_spec("complete_missing_movies")};
INSERT INTO movie FROM new_movies;
INSERT INTO added SELECT movie_id, getvariable('day') FROM new_movies;
INSERT INTO production_company FROM ({load_spec("incoming_companies")})
SEMI JOIN new_movies USING (movie_id) ANTI JOIN production_company USING (movie_id, company_id);
INSERT INTO movie_cast FROM ({load_spec("incoming_cast")})
SEMI JOIN new_movies USING (movie_id) ANTI JOIN movie_cast USING (movie_id, cast_id);
INSERT INTO crew FROM ({load_spec("incoming_crew")})
SEMI JOIN new_movies USING (movie_id) ANTI JOIN crew USING (movie_id, credit_id);

CREATE OR REPLACE TABLE reviews AS {load_spec("refreshed_reviews")};
"""


def build_expected_database(data_dir: str, run_dates: list[date]):
    """Run the reference load for each date. `api_responses` keeps only the last date's rows."""
    connection = connect_duckdb(data_dir)
    for name in [API_RESPONSES.name, *(table.name for table in DAILY_TABLES)]:
        connection.execute(f"ALTER VIEW {name} RENAME TO given_{name}")
        connection.execute(f"CREATE TABLE {name} AS FROM given_{name}")
    connection.execute("CREATE TABLE added (movie_id BIGINT, added_on DATE)")
    for run_date in run_dates:
        connection.execute(f"SET VARIABLE day = DATE '{run_date}'")
        connection.execute("""CREATE OR REPLACE TABLE api_responses AS
               FROM given_api_responses WHERE fetch_date = getvariable('day')""")
        connection.execute(DAILY_LOAD_SQL)
    return connection


def assert_same_warehouse(warehouse: Warehouse, expected_db) -> None:
    for table in DAILY_TABLES:
        assert_same_table(warehouse.read(table), expected_db, f"FROM {table.name}")
    assert_same_table(
        warehouse.read(FETCH_WORKLIST), expected_db, load_spec("fetch_worklist")
    )


def test_daily_load_matches_reference_and_is_idempotent(spark, awkward, warehouse):
    import_tables(warehouse, awkward)
    responses_df = Warehouse(spark, awkward).read(API_RESPONSES)
    run_date = RUN_DATES[1]
    expected_db = build_expected_database(awkward, [run_date])
    assert expected_db.execute("SELECT count(*) FROM added").fetchall() > [(0,)]

    merged_files = []
    for _ in range(2):
        simulate_interrupted_swap(warehouse.path(MOVIE))
        daily.run_daily(warehouse, responses_df, run_date)
        merged_files.append(
            [list_part_files(warehouse.path(table)) for table in (GENRE, REVIEWS)]
        )
        assert_same_warehouse(warehouse, expected_db)
        quarantined_df = warehouse.read(QUARANTINED_RESPONSES)
        bad_responses_df = quarantined_df.select(
            "response_id", "endpoint", "fetch_date", "reason"
        )
        assert_same_table(bad_responses_df, expected_db, load_spec("bad_responses"))
        rejected_entries_df = warehouse.read(QUARANTINED_ENTRIES).select(
            *QUARANTINED_ENTRIES.key, "reason"
        )
        assert_same_table(rejected_entries_df, expected_db, load_spec("unfit_entries"))
        assert collect_rows(warehouse.read(UNANSWERED_LISTINGS)) == [
            (run_date, 5, "IE")
        ]
        assert warehouse.read(MONTHLY_COUNTS).isEmpty()
    assert merged_files[0] == merged_files[1]

    # The next run should scan only the snapshot partitions that another job has modified.
    warehouse.append(NOW_PLAYING, make_df(spark, NOW_PLAYING, [(-5, 1, samples.DAY)]))
    missing_dates_df = read_missing_movie_dates(warehouse)
    scanned_partitions = {
        file.split("/")[-2]
        for file in missing_dates_df.inputFiles()
        if "/now_playing." in file
    }
    assert scanned_partitions == {f"now_playing_date={samples.DAY}"}
    unmatched_df = warehouse.read(NOW_PLAYING).join(
        warehouse.read(MOVIE), "movie_id", "left_anti"
    )
    assert collect_rows(missing_dates_df) == collect_rows(
        unmatched_df.select(*missing_dates_df.columns).distinct()
    )


def run_with_crash_and_restart(spark, data_dir: str, crash_before: str, job) -> tuple:
    """Crash `job` before it modifies a table, rerun it, and return the warehouse and result."""
    crashing_warehouse = drill.CrashingCopy(spark, data_dir, crash_before)
    with pytest.raises(drill.DrillCrash):
        job(crashing_warehouse, crashing_warehouse.read(API_RESPONSES))
    warehouse = WorkingCopy(spark, data_dir, crashing_warehouse.root)
    return warehouse, job(warehouse, warehouse.read(API_RESPONSES))


def test_restarted_catch_up_matches_first_attempt_and_counts_completed_months(
    spark, tables
):
    later_date = date(2019, 8, 2)
    movie_responses = [
        make_response(0, e, {"id": 2, "cast": []}, movie_id=2)
        for e in ("details", "credits")
    ]
    responses = [
        make_listing_response(1, {"id": 1}),
        make_listing_response(2, {"id": 2}, fetch_date=later_date),
        *movie_responses,
    ]
    data_dir = tables(tracked_country_list=[(1, "GB")], api_responses=responses)
    warehouse, added_df = run_with_crash_and_restart(
        spark, data_dir, MOVIE.name, partial(daily.catch_up, first_date=DAY)
    )
    # Movie 2 had no snapshot yet on the only day with both its details and credits.
    assert added_df.isEmpty() and warehouse.read(MOVIE).isEmpty()
    assert collect_rows(warehouse.read(MONTHLY_COUNTS)) == [(201906, "GB", 1)]


def test_repair_recovers_from_crash_between_cast_and_crew_writes(spark, tables):
    credits = {"cast": [{"cast_id": 4}], "crew": [{"credit_id": "c"}]}
    data_dir = tables(
        movie=[(1,)], api_responses=[make_response(1, "credits", credits, movie_id=1)]
    )
    warehouse, repaired_df = run_with_crash_and_restart(
        spark, data_dir, CREW.name, repair_missing_credits
    )
    assert collect_rows(repaired_df) == [(1, 1, 1, 1)]
    assert repair_missing_credits(warehouse, warehouse.read(API_RESPONSES)).isEmpty()
    assert warehouse.read(MOVIE_CAST).count() == warehouse.read(CREW).count() == 1


def test_backfill_is_idempotent(spark, awkward):
    warehouse = WorkingCopy(spark, awkward)
    connection = connect_duckdb(awkward)
    expected_sql = (
        f"FROM now_playing UNION ALL FROM ({load_spec('backfilled_snapshots')})"
    )
    for is_rerun in (False, True):
        added_df = backfill_late_listings(warehouse, warehouse.read(API_RESPONSES))
        assert added_df.isEmpty() == is_rerun
        assert_same_table(warehouse.read(NOW_PLAYING), connection, expected_sql)


def test_catch_up_matches_sequential_daily_runs(spark, awkward, warehouse):
    import_tables(warehouse, awkward)
    added_df = daily.catch_up(
        warehouse, Warehouse(spark, awkward).read(API_RESPONSES), RUN_DATES[0]
    )

    expected_db = build_expected_database(awkward, RUN_DATES)
    assert_same_warehouse(warehouse, expected_db)
    assert_same_table(added_df, expected_db, "FROM added")
    june_counts_sql = (
        f"FROM ({load_spec('monthly_movie_counts')}) WHERE year_month = 201906"
    )
    assert_same_table(warehouse.read(MONTHLY_COUNTS), expected_db, june_counts_sql)


@pytest.mark.parametrize("crash_before", ["movie_cast", "movie"])
def test_restart_matches_uninterrupted_run(spark, awkward, crash_before):
    warehouse = drill.crash_and_restart(spark, awkward, RUN_DATES[0], crash_before)
    assert_same_warehouse(warehouse, build_expected_database(awkward, RUN_DATES[:1]))


def test_previews_report_post_load_state(spark):
    data_dir = get_data_dir("sf0.001")
    inventory_sql = load_spec("movie_inventory")
    single_day_db = build_expected_database(data_dir, RUN_DATES[1:2])
    assert assert_same_table(
        samples.preview_daily_load(spark, data_dir), single_day_db, inventory_sql
    )

    all_days_db = build_expected_database(data_dir, RUN_DATES)
    added_sql = f"SELECT * EXCLUDE (is_stored, review_chars) FROM added NATURAL JOIN ({inventory_sql})"
    assert assert_same_table(
        samples.preview_catch_up(spark, data_dir), all_days_db, added_sql
    )

    sizes_before = connect_duckdb(data_dir).execute(load_spec("table_sizes")).fetchall()
    sizes_after = (
        build_expected_database(data_dir, RUN_DATES[:1])
        .execute(load_spec("table_sizes"))
        .fetchall()
    )
    expected = [
        (name, rows_before, *stats_after)
        for (name, rows_before, _), (_, *stats_after) in zip(sizes_before, sizes_after)
    ]
    assert collect_rows(samples.restart_drill(spark, data_dir)) == expected


def test_movie_is_added_on_first_date_with_details_credits_and_snapshot(spark):
    day1, day2, day3 = RUN_DATES
    fetch_dates_by_movie = {1: RUN_DATES, 2: [day1], 3: [day1], 4: [day1], 5: [day3]}
    responses = [
        make_response(
            0, endpoint, {"id": 1, "cast": []}, movie_id=movie_id, fetch_date=day
        )
        for movie_id, days in fetch_dates_by_movie.items()
        for day in days
        for endpoint in ("details", "credits")
    ]
    arrivals_df = plan_movie_arrivals(
        filter_valid(
            validate_and_deduplicate(make_df(spark, API_RESPONSES, responses))
        ),
        RUN_DATES,
        make_df(
            spark, NOW_PLAYING, [(3, 1, day2), (4, 1, day1), (5, 1, date(2019, 1, 1))]
        ),
        make_df(spark, NOW_PLAYING, [(1, 1, day2), (2, 1, day2)]),
        make_df(spark, MOVIE, [(9,)]),
    )
    assert collect_rows(arrivals_df, "movie_id", "added_on", "has_played") == [
        (1, day2, True),
        (2, None, True),
        (3, day1, False),
        (4, None, False),
        (5, day3, True),
    ]


def test_monthly_counts_overwrite_only_target_months(spark, warehouse):
    year_end = date(2019, 12, 31)
    new_year = date(2020, 1, 1)
    snapshots = [
        (1, 1, date(2019, 12, 1)),
        (1, 1, year_end),
        (2, 1, new_year),
        (3, 1, date(2020, 1, 2)),
    ]
    warehouse.overwrite(NOW_PLAYING, make_df(spark, NOW_PLAYING, snapshots))
    warehouse.overwrite(
        TRACKED_COUNTRY_LIST, make_df(spark, TRACKED_COUNTRY_LIST, [(1, "GB")])
    )
    existing_counts = [(201801, "GB", 9), (201912, "US", 9)]
    warehouse.overwrite(MONTHLY_COUNTS, make_df(spark, MONTHLY_COUNTS, existing_counts))

    store_monthly_counts(warehouse, new_year)
    store_monthly_counts(warehouse, new_year, "current_month")
    prior_month_counts = [(201801, "GB", 9), (201912, "GB", 1)]
    assert collect_rows(warehouse.read(MONTHLY_COUNTS)) == [
        *prior_month_counts,
        (202001, "GB", 1),
    ]

    rebuild_monthly_counts(warehouse)
    assert collect_rows(warehouse.read(MONTHLY_COUNTS)) == [
        *prior_month_counts,
        (202001, "GB", 2),
    ]
