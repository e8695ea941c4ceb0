"""Tests for warehouse storage: which rows and files each write operation changes or preserves."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.bookkeeping import FETCH_WORKLIST
from marquee.plans import compaction, lookups, setup
from marquee.plans.worklists import build_fetch_worklist
from marquee.schema import (
    API_RESPONSES,
    FULL_COUNTRY_LIST,
    GENRE,
    GENRE_TYPE,
    MOVIE,
    NOW_PLAYING,
    REVIEWS,
    TRACKED_COUNTRY_LIST,
    WAREHOUSE_TABLES,
)
from marquee.sources import segments
from marquee.sources.scratch import Scratch, get_checkpoint_dir
from marquee.sources.segments import NUM_BUCKETS_KEY, prune_segments
from marquee.sources.warehouse import Warehouse, WorkingCopy
from tests.support import (
    DAY,
    simulate_interrupted_swap,
    list_part_files,
    make_df,
    make_response,
    collect_rows,
)

MONDAY = date(2019, 6, 3)
TUESDAY = date(2019, 6, 4)


def test_replace_partitions_overwrites_and_clears_only_target_partition(
    spark, warehouse
):
    def make_snapshots_df(*rows):
        return make_df(spark, NOW_PLAYING, rows)

    warehouse.overwrite(
        NOW_PLAYING, make_snapshots_df((1, 1, MONDAY), (1, 1, TUESDAY), (2, 1, TUESDAY))
    )
    monday_path = f"{warehouse.path(NOW_PLAYING)}/now_playing_date={MONDAY}"
    monday_files = list_part_files(monday_path)

    warehouse.replace_partitions(
        NOW_PLAYING, make_snapshots_df((2, 1, TUESDAY)), clear=[TUESDAY]
    )
    remaining_keys = collect_rows(warehouse.read(NOW_PLAYING), *NOW_PLAYING.key)
    assert remaining_keys == [(1, 1, MONDAY), (2, 1, TUESDAY)]
    warehouse.replace_partitions(
        NOW_PLAYING, warehouse.empty(NOW_PLAYING), clear=[TUESDAY]
    )
    assert collect_rows(warehouse.read(NOW_PLAYING), *NOW_PLAYING.key) == [
        (1, 1, MONDAY)
    ]
    assert list_part_files(monday_path) == monday_files


def test_failed_replace_preserves_existing_partition(spark, warehouse):
    warehouse.overwrite(NOW_PLAYING, make_df(spark, NOW_PLAYING, [(1, 1, MONDAY)]))
    failing_df = warehouse.read(NOW_PLAYING).withColumn(
        "popularity", F.raise_error("lost")
    )
    with pytest.raises(PySparkException):
        warehouse.replace_partitions(NOW_PLAYING, failing_df)
    assert collect_rows(warehouse.read(NOW_PLAYING), *NOW_PLAYING.key) == [
        (1, 1, MONDAY)
    ]


@pytest.mark.parametrize("table", [GENRE_TYPE, MOVIE], ids=lambda table: table.name)
def test_failed_overwrite_preserves_existing_table(spark, warehouse, table):
    warehouse.overwrite(table, make_df(spark, table, [(1, "Old")]))
    failing_df = make_df(spark, table, [(2,)]).withColumn(
        table.columns[1], F.raise_error("lost")
    )
    with pytest.raises(PySparkException):
        warehouse.overwrite(table, failing_df)
    assert collect_rows(warehouse.read(table), *table.columns[:2]) == [(1, "Old")]


def test_merge_rewrites_only_file_containing_updated_row(spark, warehouse):
    existing_rows = [(1, f"r{i}", "old") for i in range(200)]
    warehouse.overwrite(REVIEWS, make_df(spark, REVIEWS, existing_rows[:100]))
    warehouse.merge(REVIEWS, make_df(spark, REVIEWS, existing_rows[100:]))
    files_before = list_part_files(warehouse.path(REVIEWS))
    candidate_segments = prune_segments(
        warehouse.folders(REVIEWS), make_df(spark, REVIEWS, existing_rows[:1]), REVIEWS
    )
    assert len(candidate_segments) == 2

    batch = [(1, "r0", None), *((2, f"r{i}", "new") for i in range(50))]
    warehouse.merge(REVIEWS, make_df(spark, REVIEWS, batch))
    assert set(collect_rows(warehouse.read(REVIEWS), *REVIEWS.key, "author")) == {
        *existing_rows[1:],
        *batch,
    }
    assert warehouse.read(REVIEWS).count() == 250
    assert (
        len(files_before) == 16
        and len(files_before - list_part_files(warehouse.path(REVIEWS))) == 1
    )


def test_merge_adds_files_only_when_rewritten_files_reach_target_size(
    spark, warehouse, monkeypatch
):
    def merge_and_count_files(day: int) -> int:
        batch = [(movie_id, "r", f"day {day}") for movie_id in range(100 * day)]
        warehouse.merge(REVIEWS, make_df(spark, REVIEWS, batch))
        assert collect_rows(warehouse.read(REVIEWS), *REVIEWS.key, "author") == batch
        return len(list_part_files(warehouse.path(REVIEWS)))

    assert [merge_and_count_files(day) for day in (1, 2, 3)] == [8, 8, 8]
    monkeypatch.setattr(segments, "FILE_BYTES", 1)
    assert merge_and_count_files(4) == 16


def test_merge_replaces_all_rows_for_key_spanning_multiple_files(spark, warehouse):
    for genre_id in (1, 2):
        warehouse.append(GENRE, make_df(spark, GENRE, [(7, genre_id)]))
    warehouse.merge(GENRE, make_df(spark, GENRE, [(7, 2), (7, 3)]), on=["movie_id"])
    assert collect_rows(warehouse.read(GENRE)) == [(7, 2), (7, 3)]


def test_merge_preserves_existing_rows_in_segments_receiving_new_keys(spark, warehouse):
    warehouse.overwrite(
        MOVIE, make_df(spark, MOVIE, [(movie_id, "Old") for movie_id in range(50)])
    )
    batch = [(0, "New"), *((movie_id, "New") for movie_id in range(50, 60))]
    warehouse.merge(MOVIE, make_df(spark, MOVIE, batch))
    assert collect_rows(warehouse.read(MOVIE).groupBy("title").count()) == [
        ("New", 11),
        ("Old", 49),
    ]


def test_interrupted_swap_does_not_lose_or_duplicate_rows(spark, warehouse):
    existing_rows = [(movie_id, 1) for movie_id in range(100)]
    warehouse.overwrite(GENRE, make_df(spark, GENRE, existing_rows))
    simulate_interrupted_swap(warehouse.path(GENRE))
    warehouse.insert_new(GENRE, make_df(spark, GENRE, existing_rows))
    assert collect_rows(warehouse.read(GENRE)) == existing_rows

    simulate_interrupted_swap(warehouse.path(GENRE))
    warehouse.merge(GENRE, make_df(spark, GENRE, [(0, 2)]), on=["movie_id"])
    assert collect_rows(warehouse.read(GENRE)) == [(0, 2), *existing_rows[1:]]


def test_compaction_merges_only_small_files_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    setup.create_tables(warehouse, compaction.INSERT_ONLY_TABLES)
    movies = [(movie_id, "ab") for movie_id in range(300)]
    warehouse.append(MOVIE, make_df(spark, MOVIE, movies[:100]))
    full_files = list_part_files(warehouse.root)
    with monkeypatch.context() as patch:
        patch.setattr(segments, "FILE_BYTES", 1)
        warehouse.append(MOVIE, make_df(spark, MOVIE, movies[100:200]))
    warehouse.append(MOVIE, make_df(spark, MOVIE, movies[200:]))
    simulate_interrupted_swap(warehouse.path(MOVIE))

    totals = collect_rows(compaction.compact(warehouse))
    assert totals[:2] == [
        ("crew", 0, 0, 0, 0, 0, 0),
        ("movie", 300, 300, 2700, 600, 24, 16),
    ]
    assert collect_rows(warehouse.read(MOVIE), "movie_id", "title") == movies
    compacted_files = list_part_files(warehouse.root)
    compaction.compact(warehouse)
    assert full_files < compacted_files == list_part_files(warehouse.root)


def test_merge_handles_changed_bucket_count(spark, warehouse):
    warehouse.overwrite(
        GENRE, make_df(spark, GENRE, [(m, g) for m in range(20) for g in (1, 2)])
    )
    spark.conf.set(NUM_BUCKETS_KEY, "3")
    try:
        warehouse.merge(
            GENRE, make_df(spark, GENRE, [(m, 3) for m in range(19)]), on=["movie_id"]
        )
    finally:
        spark.conf.unset(NUM_BUCKETS_KEY)
    assert collect_rows(warehouse.read(GENRE)) == [
        *((m, 3) for m in range(19)),
        (19, 1),
        (19, 2),
    ]


def test_table_is_read_only_until_imported(spark, warehouse):
    snapshots_df = make_df(spark, NOW_PLAYING, [(1, 1, MONDAY), (1, 1, TUESDAY)])
    snapshots_df.write.parquet(warehouse.path(NOW_PLAYING))
    assert warehouse.read(NOW_PLAYING, [MONDAY]).count() == 1
    with pytest.raises(ValueError, match="import it"):
        warehouse.replace_partitions(NOW_PLAYING, snapshots_df)


def test_working_copy_does_not_modify_source_warehouse(spark, warehouse):
    warehouse.overwrite(MOVIE, make_df(spark, MOVIE, [(1, "First")]))
    files_before = list_part_files(warehouse.root)

    working_copy = WorkingCopy(spark, warehouse.root)
    working_copy.insert_new(
        MOVIE, make_df(spark, MOVIE, [(1, "Renamed"), (2, "Second")])
    )
    assert collect_rows(working_copy.read(MOVIE), "title") == [("First",), ("Second",)]
    assert list_part_files(warehouse.root) == files_before


def test_initialize_requires_reset_to_overwrite_existing_warehouse(spark, warehouse):
    genre_response = make_response(
        1, "genre_list", {"genres": [{"id": 7, "name": "Farce"}]}
    )
    responses_df = make_df(spark, API_RESPONSES, [genre_response])
    warehouse.overwrite(MOVIE, make_df(spark, MOVIE, [(1,)]))
    with pytest.raises(setup.WarehouseExistsError):
        setup.initialize(warehouse, responses_df, DAY)
    assert warehouse.read(MOVIE).count() == 1

    setup.initialize(warehouse, responses_df, DAY, reset=True)
    assert warehouse.read(MOVIE).isEmpty()
    assert collect_rows(warehouse.read(GENRE_TYPE)) == [(7, "Farce")]
    for table in WAREHOUSE_TABLES:
        assert warehouse.read(table).dtypes == [
            (field.name, field.type) for field in table.fields
        ]


def test_fetch_worklist_uses_tracked_countries_and_language(spark, warehouse):
    setup.create_tables(warehouse, [TRACKED_COUNTRY_LIST, MOVIE])
    warehouse.overwrite(
        FULL_COUNTRY_LIST, make_df(spark, FULL_COUNTRY_LIST, [("IE", "Ireland", 4)])
    )
    warehouse.overwrite(NOW_PLAYING, make_df(spark, NOW_PLAYING, [(5, 8, MONDAY)]))
    for country_code in ("NZ", "IE", "NZ"):
        lookups.track_country(warehouse, country_code, DAY)
    assert collect_rows(warehouse.read(TRACKED_COUNTRY_LIST)) == [
        (4, "IE", DAY),
        (9, "NZ", DAY),
    ]

    lookups.set_language(warehouse, "fr-FR", DAY)
    build_fetch_worklist(warehouse)
    assert collect_rows(warehouse.read(FETCH_WORKLIST), "request") == [
        ("movie/5/credits?language=fr-FR",),
        ("movie/5?language=fr-FR",),
        ("movie/now_playing?language=fr-FR&region=IE",),
        ("movie/now_playing?language=fr-FR&region=NZ",),
    ]


def test_import_reconciliation_detects_changed_values(spark, tables, tmp_path):
    class CorruptingWarehouse(Warehouse):
        def overwrite(self, table, df):
            super().overwrite(table, df.withColumn("title", F.lit("FIRST")))

    source_root = tables(movie=[(1, "First")])
    with pytest.raises(setup.ReconciliationError, match="movie.title$"):
        setup.import_tables(
            CorruptingWarehouse(spark, tmp_path / "damaged"), source_root
        )
    with pytest.raises(ValueError, match="into itself"):
        setup.import_tables(Warehouse(spark, f"{source_root}/../tables"), source_root)


def test_scratch_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with Scratch(spark) as scratch:
        (file_uri,) = scratch.save(spark.range(0, 3, 1, 1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
