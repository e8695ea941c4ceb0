"""Report tests beyond the SQL row comparisons: ordering, arguments, estimates and query plans."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marquee import samples
from marquee.audits.stored import constraint_audit
from marquee.operators.ranking import add_global_row_number
from marquee.operators.responses import decode_latest_responses, get_latest_attempts
from marquee.operators.reviews import detect_review_changes, filter_with_results
from marquee.operators.skew import salted_join
from marquee.reports import (
    estimates,
    genres,
    people,
    playing,
    popularity,
    production,
    reviews,
)
from marquee.schema import API_RESPONSES, CONTENT_TABLES, REVIEWS
from marquee.sources.service import REVIEW_PAGES
from marquee.sources.warehouse import Warehouse
from marquee.specs import load_spec
from tests.support import (
    DAY,
    assert_same_table,
    get_data_dir,
    connect_duckdb,
    collect_rows,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def assert_estimates_close(estimates_df, connection, sql: str) -> None:
    expected = {row[:-1]: row[-1] for row in connection.execute(sql).fetchall()}
    actual = {row[:-1]: row[-1] for row in collect_rows(estimates_df)}
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= max(2, 0.05 * count)
        for key, count in expected.items()
    )


@pytest.fixture
def crowded(tables) -> str:
    """Create a dataset with enough distinct movies and authors that sketches must approximate."""
    movie_ids = range(40_000)
    return tables(
        tracked_country_list=[(0, "GB"), (1, "GB"), (2, "US")],
        movie=[(movie_id,) for movie_id in movie_ids if movie_id % 9],
        now_playing=[
            (
                movie_id,
                (movie_id + week) % 4,
                DAY + timedelta(7 * week),
                None,
                None,
                movie_id % 997 or None,
            )
            for week in range(6)
            for movie_id in movie_ids[3_000 * week : 3_000 * week + 25_000]
        ],
        reviews=[
            (movie_id, "r", "a" * (movie_id % 3) + str(movie_id % 9_000 or ""))
            for movie_id in movie_ids
        ],
    )


def test_reports_are_sorted_by_count_descending(spark):
    data_dir = get_data_dir("sf0.001")
    reports = (
        samples.genre_counts,
        samples.genre_daily_counts,
        production.production_countries,
    )
    for report in reports:
        counts = [row.movie_count for row in report(spark, data_dir).collect()]
        assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)
    authors = reviews.review_authors(spark, data_dir).collect()
    sort_keys = [(-row.count_country_reviews, row.country_code) for row in authors]
    assert sort_keys == sorted(sort_keys)


def test_arguments_filter_reports_and_none_disables_filter(spark, tables):
    root = tables(
        tracked_country_list=[(1, "GB"), (2, "US"), (3, "IE")],
        movie=[(1, "Twins"), (2, "Twins")],
        now_playing=[
            (1, 1, DAY, 0, 0, 10),
            (1, 2, DAY, 0, 0, 10),
            (2, 2, DAY, 0, 0, 10.5),
        ],
        production_company=[
            (1, 1, None, "US"),
            (1, 2, None, "US"),
            (1, 3, None, "GB"),
            (2, 4),
        ],
        reviews=[(1, "r1", "Ann"), (2, "r1", "Ann"), (2, "r2", "Ann")],
    )
    assert collect_rows(playing.movies_playing(spark, root, "US", DAY)) == [
        ("US", DAY, "Twins")
    ]
    assert playing.movies_playing(spark, root, None, None).count() == 2
    popularity_df = popularity.movie_popularity(spark, root, "Twins", DAY)
    assert collect_rows(popularity_df, "popularity") == [(10.0,), (10.5,)]
    assert collect_rows(
        popularity.movie_popularity(spark, root, title_like="Tw%")
    ) == collect_rows(popularity_df)
    assert collect_rows(reviews.review_authors(spark, root, "US", DAY)) == [
        ("Ann", "US", DAY, 2)
    ]
    top_countries_df = production.production_countries(spark, root, top=1)
    assert collect_rows(top_countries_df) == [("GB", 1, 1), ("US", 1, 1)]


def test_constraint_audit_counts_violations(spark, tables):
    root = tables(
        tracked_country_list=[
            (1, "GB"),
            (1, "GB   "),
            (1, "GBR"),
            (2, None),
            (None, "US"),
        ]
    )
    audit_df = constraint_audit(spark, root)
    assert collect_rows(audit_df.filter("row_count > 0")) == [
        ("tracked_country_list", 5, 2, 2, 1)
    ]
    assert_same_table(audit_df, connect_duckdb(root), load_spec("constraint_audit"))


def test_reports_match_sql_with_skewed_movie_id(spark, tables):
    director_fields = (None, "Directing", "Director")
    root = tables(
        tracked_country_list=[(1, "GB"), (2, "GB"), (3, "US")],
        movie=[(movie_id,) for movie_id in range(9)],
        now_playing=[
            (m, c, DAY + timedelta(d))
            for m in range(9)
            for c in (1, 2, 3)
            for d in (0, m + 1)
        ],
        reviews=[(0, f"r{n}", f"a{n % 700}" if n % 5 else None) for n in range(3_000)]
        + [
            (1 + n % 9, f"r{n}", f"a{n % 700}" if n % 10 else None)
            for n in range(0, 4_000, 7)
        ],
        movie_cast=[
            (m, n, n * (m + 1) % 900) for m in range(9) for n in range(900 // (m + 1))
        ],
        crew=[
            (m, f"c{n}", n * (m + 1), *director_fields)
            for m in range(9)
            for n in range(40 // (m + 1))
        ],
    )
    for report in (reviews.review_authors, people.actor_director_pairs):
        assert (
            assert_same_table(
                report(spark, root), connect_duckdb(root), load_spec(report.__name__)
            )
            > 1_000
        )


@pytest.mark.parametrize("order", [1, -1])
def test_salted_join_spreads_hot_key_on_either_side_across_partitions(spark, order):
    large_df = spark.range(6_000).withColumn("key", F.expr("IF(id < 5000, 0, id)"))
    small_df = spark.range(30).selectExpr(
        "IF(id < 20, 0, id + 5000) AS key", "id AS other"
    )
    joined_df = salted_join(*(large_df, small_df)[::order], ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 5_000 * 20 + 10
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_global_row_number_is_sequential_across_partitions(spark):
    df = spark.range(5_000).withColumn("third", F.col("id") % 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = add_global_row_number(df, [F.desc("third"), "id"], "number")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(numbered_df.inputFiles()) > 1
    expected = sorted(range(5_000), key=lambda n: (-(n % 3), n))
    assert collect_rows(numbered_df, "number", "id") == list(
        enumerate(expected, start=1)
    )


def test_approx_distinct_counts_are_within_five_percent(spark, crowded, awkward):
    rolling_sql = load_spec("rolling_movie_counts")
    reach_sql = load_spec("author_reach")
    for root in (crowded, awkward):
        assert_estimates_close(
            estimates.approx_rolling_movie_counts(spark, root),
            connect_duckdb(root),
            rolling_sql,
        )
        assert_estimates_close(
            estimates.approx_reviewer_reach(spark, root),
            connect_duckdb(root),
            reach_sql,
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, crowded, awkward
):
    for root in (crowded, awkward):
        groups = connect_duckdb(root).execute(load_spec("popularity_values")).fetchall()
        estimated = collect_rows(estimates.approx_popularity_quantiles(spark, root))
        for (month, country_code, values), row in zip(groups, estimated, strict=True):
            assert row[:3] == (month, country_code, len(values))
            tolerance = 0.005 * len(values) + 1
            for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
                min_rank = bisect_left(values, value) + 1
                max_rank = bisect_right(values, value)
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= quantile * len(values)
                    <= max_rank + tolerance
                )


def test_single_day_report_prunes_partitions_and_columns(
    spark, awkward, warehouse, capsys
):
    for table in CONTENT_TABLES:
        warehouse.overwrite(table, Warehouse(spark, awkward).read(table))
    report_df = samples.genre_counts(spark, warehouse.root)
    (snapshot_file,) = (
        file for file in report_df.inputFiles() if "now_playing" in file
    )
    assert "now_playing_date=2019-06-06" in snapshot_file
    assert genres.genre_counts(spark, warehouse.root, day=DAY).isEmpty()
    plan = get_query_plan(report_df, capsys)
    assert "EqualTo(country_code,GB)" in plan
    assert "title" not in plan and "popularity" not in plan


def test_filtering_decoded_body_does_not_reparse_json(spark, awkward, capsys):
    decoded_df = decode_latest_responses(
        Warehouse(spark, awkward).read(API_RESPONSES), REVIEW_PAGES
    )
    plan = get_query_plan(filter_with_results(decoded_df), capsys)
    # The second from_json call only runs on bodies that failed the first parse.
    assert plan.count("from_json(") == 2
    assert "EqualTo(endpoint,reviews)" in plan and "Python" not in plan


def test_change_detection_does_not_shuffle_stored_review_text(spark, awkward, capsys):
    text_exprs = (f"concat(id, 'x') AS {name}" for name in REVIEWS.columns[1:])
    incoming_df = spark.range(3).selectExpr("id AS movie_id", *text_exprs)
    stored_df = Warehouse(spark, awkward).read(REVIEWS).hint("merge")
    plan = get_query_plan(detect_review_changes(incoming_df, stored_df), capsys)
    (stored_text_col,) = re.findall(r"Scan parquet.*\nOutput.*(review_text#\d+)", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput(.*)", plan)
    assert len(shuffle_inputs) == 2 and not any(
        stored_text_col in columns for columns in shuffle_inputs
    )


def test_get_latest_attempts_shuffles_bodies_once(spark, awkward, capsys):
    plan = get_query_plan(
        get_latest_attempts(Warehouse(spark, awkward).read(API_RESPONSES)), capsys
    )
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert (
        sum("body" in columns for columns in read_schemas)
        == plan.count("partial_max_by(")
        == 1
    )
    assert not any(
        "body" in columns for columns in re.findall(r"\) Exchange\nInput(.*)", plan)
    )


def test_review_authors_scans_reviews_twice_and_prunes_review_text(
    spark, awkward, capsys, monkeypatch
):
    captured_dfs = []
    original_checkpointed = reviews.checkpointed
    monkeypatch.setattr(
        reviews,
        "checkpointed",
        lambda df: captured_dfs.append(df) or original_checkpointed(df),
    )
    captured_dfs.append(reviews.review_authors(spark, awkward))
    combined_plans = "".join(get_query_plan(df, capsys) for df in captured_dfs)
    assert len(re.findall(r"ReadSchema: .*review_id", combined_plans)) == 2
    assert "review_text" not in combined_plans
