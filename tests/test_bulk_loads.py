"""Tests for bulk load output and idempotency."""

from __future__ import annotations

from datetime import timedelta

import pytest

from marquee.bookkeeping import LOADED_FILES, QUARANTINED_RECORDS
from marquee.plans import bulk, verified
from marquee.plans.drill import CrashingCopy, DrillCrash
from marquee.plans.reviews import upsert_reviews
from marquee.schema import (
    CREW,
    DAILY_TABLES,
    GENRE,
    MOVIE,
    MOVIE_CAST,
    NOW_PLAYING,
    PRODUCTION_COMPANY,
    REVIEWS,
    STAGED_RECORDS,
)
from marquee.sources.warehouse import WorkingCopy
from marquee.specs import load_spec
from tests.support import (
    DAY,
    assert_same_table,
    get_data_dir,
    connect_duckdb,
    list_part_files,
    make_df,
    make_listing_response,
    collect_rows,
)


def union_inserted_sql(table, spec_name: str) -> str:
    inserted_sql = (
        f"SELECT * EXCLUDE inserted FROM ({load_spec(spec_name)}) WHERE inserted"
    )
    return f"FROM {table.name} UNION ALL {inserted_sql}"


# Maps each table to its load function and the SQL for its expected contents after the load.
LOADS = {
    MOVIE: (bulk.load_movie_files, union_inserted_sql(MOVIE, "bulk_loaded_movies")),
    PRODUCTION_COMPANY: (
        bulk.load_company_files,
        union_inserted_sql(PRODUCTION_COMPANY, "bulk_loaded_companies"),
    ),
    MOVIE_CAST: (
        bulk.load_cast_files,
        union_inserted_sql(MOVIE_CAST, "bulk_loaded_cast"),
    ),
    CREW: (bulk.load_crew_files, union_inserted_sql(CREW, "bulk_loaded_crew")),
    GENRE: (bulk.load_genre_files, load_spec("bulk_loaded_genres")),
    REVIEWS: (bulk.load_review_files, load_spec("bulk_loaded_reviews")),
    NOW_PLAYING: (
        bulk.load_listing_files,
        f"""WITH loaded AS (SELECT * EXCLUDE replaced FROM ({load_spec("bulk_loaded_snapshots")}))
            FROM loaded UNION ALL
            FROM now_playing ANTI JOIN loaded USING (movie_id, country_id, now_playing_date)""",
    ),
}


@pytest.mark.parametrize("table", LOADS, ids=lambda table: table.name)
def test_load_writes_target_and_quarantine_idempotently(spark, awkward, table):
    warehouse = WorkingCopy(spark, awkward)
    connection = connect_duckdb(awkward)
    load_fn, expected_sql = LOADS[table]
    table_records_sql = (
        f"FROM ({load_spec('judged_records')}) WHERE target_table = '{table.name}'"
    )
    connection.execute(f"CREATE TABLE own AS {table_records_sql}")
    rejected_file_predicate = """file_id IN (SELECT file_id FROM own GROUP BY file_id
        HAVING count(DISTINCT movie_id) FILTER (fits AND country_id IS NOT NULL) < count(*))"""
    quarantine_predicate = (
        rejected_file_predicate if table is NOW_PLAYING else "fits IS NOT TRUE"
    )
    quarantined_sql = f"SELECT record_id FROM own WHERE {quarantine_predicate}"
    for _ in range(2):
        load_fn(warehouse, warehouse.read(STAGED_RECORDS))
        assert_same_table(warehouse.read(table), connection, expected_sql)
        quarantined_df = warehouse.read(QUARANTINED_RECORDS).select("record_id")
        assert assert_same_table(quarantined_df, connection, quarantined_sql)


def test_replayed_file_does_not_overwrite_newer_data(spark, tables):
    warehouse = WorkingCopy(spark, tables())
    files = [("genre", ["7,1", "7,2"]), ("reviews", ["7|r||old|"])]
    files += [("genre", ["7,2", "7,3"]), ("reviews", ["8|r||other|"])]
    records = [
        (10 * file_id + n, file_id, target, DAY, None, text)
        for file_id, (target, texts) in enumerate(files)
        for n, text in enumerate(texts)
    ]

    def load_batch(batch: list[tuple]) -> None:
        bulk.load_genre_files(warehouse, make_df(spark, STAGED_RECORDS, batch))
        bulk.load_review_files(warehouse, make_df(spark, STAGED_RECORDS, batch))

    load_batch(records[:3])
    upsert_reviews(warehouse, make_df(spark, REVIEWS, [(7, "r", None, "new")]))
    load_batch(records)
    assert collect_rows(warehouse.read(GENRE)) == [(7, 2), (7, 3)]
    assert collect_rows(warehouse.read(REVIEWS), "review_text") == [
        ("new",),
        ("other",),
    ]


def test_verified_load_applies_only_accepted_files_and_recovers_from_crash(spark):
    data_dir = get_data_dir("sf0.001")
    connection = connect_duckdb(data_dir)
    connection.execute(f"""CREATE TABLE accepted AS FROM staged_records
            SEMI JOIN (FROM ({load_spec("file_verdicts")}) WHERE accepted) USING (file_id, target_table)
            ANTI JOIN (FROM staged_records
                       WHERE target_table = 'now_playing' AND country_id IS NULL)
                USING (file_id, target_table);
            CREATE TABLE refused AS FROM staged_records EXCEPT FROM accepted;
            CREATE OR REPLACE VIEW staged_records AS FROM accepted""")
    crashing_warehouse = CrashingCopy(spark, data_dir, crash_before=LOADED_FILES.name)
    with pytest.raises(DrillCrash):
        verified.load_verified_files(
            crashing_warehouse, crashing_warehouse.read(STAGED_RECORDS)
        )

    warehouse = WorkingCopy(spark, data_dir, crashing_warehouse.root)
    verified.load_verified_files(warehouse, warehouse.read(STAGED_RECORDS))
    files_before = [
        list_part_files(warehouse.path(table))
        for table in (*DAILY_TABLES, LOADED_FILES)
    ]
    verified.load_verified_files(warehouse, warehouse.read(STAGED_RECORDS))
    assert files_before == [
        list_part_files(warehouse.path(table))
        for table in (*DAILY_TABLES, LOADED_FILES)
    ]
    for table, (_, expected_sql) in LOADS.items():
        assert_same_table(warehouse.read(table), connection, expected_sql)
    quarantined_df = warehouse.read(QUARANTINED_RECORDS).drop("fault")
    assert assert_same_table(quarantined_df, connection, "FROM refused")


def test_each_file_has_one_outcome_across_two_loads(spark, tables):
    previous_day = DAY - timedelta(1)
    records = [
        (1, 1, "genre", previous_day, None, "7,1"),
        (2, 1, "genre", previous_day, None, "7,2"),
        (3, 2, "now_playing", previous_day, None, "7,1,1,1"),
        (4, 3, "now_playing", DAY, 1, "7,,,2.5"),
        (5, 4, "reviews", DAY, None, "8|r||text|"),
    ]
    data_dir = tables(
        staged_records=records,
        genre=[(7, 1)],
        tracked_country_list=[(1, "GB")],
        api_responses=[make_listing_response(1, {"id": 7, "genre_ids": [2, 3]})],
    )
    assert collect_rows(verified.preview_arriving_files(spark, data_dir, DAY)) == [
        (1, "genre", 1, True, 2, 1, 1),
        (2, "now_playing", 1, False, 1, 0, 0),
        (3, "now_playing", 2, True, 1, 1, 1),
        (4, "reviews", 2, True, 1, 1, 1),
    ]
    assert collect_rows(verified.preview_load_verified_files(spark, data_dir)) == [
        (7, False, None, [1, 2], 1, 0, 0, 0, 0, 0, 2.5),
        (8, False, None, [], 0, 0, 0, 0, 1, 4, 0.0),
    ]
