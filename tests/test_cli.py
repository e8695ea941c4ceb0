"""CLI tests covering argument parsing and an end-to-end run from setup to reporting."""

from __future__ import annotations

from datetime import date

import pytest

from marquee.cli import build_parser, run
from marquee.commands import COMMANDS
from marquee.schema import API_RESPONSES, MONTHLY_COUNTS
from marquee.sources.landing import write_landing_responses
from tests.support import (
    DAY,
    list_part_files,
    make_df,
    make_listing_response,
    make_response,
    collect_rows,
)


def test_options_are_parsed_by_parameter_type():
    parse = build_parser().parse_args
    options = parse("genre-counts --warehouse w --country all --day 2020-02-29".split())
    assert (options.country, options.day, options.genre) == (
        None,
        date(2020, 2, 29),
        None,
    )
    options = parse("popularity-after-release --warehouse w --days-after 1 2".split())
    assert options.days_after == [1, 2]
    assert parse("initialize --warehouse w --reset".split()).reset
    with pytest.raises(SystemExit):
        parse("run-daily --warehouse w --period last_year".split())
    assert len({command.__name__ for command in COMMANDS}) == len(COMMANDS)


def test_initializes_loads_and_queries_warehouse(spark, warehouse, tmp_path, capsys):
    def run_cli(*args: object) -> None:
        argv = [*map(str, args), "--warehouse", warehouse.root]
        run(spark, build_parser().parse_args(argv))

    crew = [
        {
            "credit_id": "c",
            "department": "Directing",
            "job": "Director",
            "name": "Ann Lee",
        }
    ]
    responses = [
        make_response(1, "genre_list", {"genres": [{"id": 7, "name": "Farce"}]}),
        make_listing_response(2, {"id": 1, "genre_ids": [7]}),
        make_response(3, "details", {"id": 1, "title": "Twins"}, movie_id=1),
        make_response(4, "credits", {"cast": [], "crew": crew}, movie_id=1),
    ]
    write_landing_responses(
        make_df(spark, API_RESPONSES, responses), str(tmp_path / "landing")
    )
    for command in ("initialize", "run-daily"):
        run_cli(command, "--landing", tmp_path / "landing", "--run-date", DAY)

    run_cli("genre-counts", "--day", DAY, "--output", tmp_path / "report")
    assert collect_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("GB", DAY, "Farce", 1)
    ]
    run_cli(
        "sql", "--statement", "SELECT title, name FROM movie JOIN crew USING (movie_id)"
    )
    assert "|Twins|Ann Lee|" in capsys.readouterr().out

    files_before = list_part_files(warehouse.root)
    run_cli("rebuild-monthly-counts", "--dry-run")
    assert list_part_files(warehouse.root) == files_before
    run_cli("rebuild-monthly-counts")
    assert collect_rows(warehouse.read(MONTHLY_COUNTS)) == [(201906, "GB", 1)]
