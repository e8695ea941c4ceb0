"""Tests for delimited files. The malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
import re
from datetime import date

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.bookkeeping import QUARANTINED_RECORDS, SPLIT_RECORDS, VERIFIED_RECORDS
from marquee.functions.records import split_record
from marquee.functions.text import try_cast_text
from marquee.plans import bulk, staging
from marquee.plans.exports import MOVIE_EXPORT
from marquee.schema import MOVIE, REVIEWS, STAGED_RECORDS
from marquee.sources.delimited import (
    read_files,
    read_records,
    with_record_text,
    write_files,
)
from marquee.sources.layouts import GENRE_FILE, MOVIE_FILE, REVIEW_FILE
from marquee.sources.warehouse import WorkingCopy
from tests.support import DAY, make_df, sort_rows, collect_rows

SPECIAL_TOKENS = [
    '"',
    '""',
    "|",
    "~",
    "\\",
    r"\N",
    "NULL",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\0",
    "\ufeff",
]
TEXTS = st.lists(
    st.sampled_from(SPECIAL_TOKENS) | st.characters(codec="utf-8"), max_size=6
).map("".join)

CONVERSIONS = {
    "int": {
        "-007": -7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "+1": None,
        "1.0": None,
    },
    "bigint": {
        str(-(2**63)): -(2**63),
        str(2**63): None,
        " 1": None,
        "1\n": None,
        "٣": None,
    },
    "double": {
        "7": 7.0,
        "-1.5E-1": -0.15,
        "1e999": None,
        "NaN": None,
        "1d": None,
        "7,5": None,
    },
    "boolean": {"tRUE": True, "false": False, "yes": None, "1": None, "None": None},
    "date": {
        "2020-02-29": date(2020, 2, 29),
        "2019-02-29": None,
        "2019": None,
        "2019-6-5": None,
    },
}


def format_record(fields, delimiter: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.mark.parametrize("sql_type", CONVERSIONS)
def test_try_cast_text_accepts_only_strict_formats(spark, sql_type):
    texts_df = spark.range(1).select(
        F.explode(F.lit(list(CONVERSIONS[sql_type]))).alias("text")
    )
    converted_df = texts_df.withColumn("value", try_cast_text(F.col("text"), sql_type))
    assert dict(collect_rows(converted_df)) == CONVERSIONS[sql_type]


@settings(max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(st.tuples(TEXTS, TEXTS, TEXTS), min_size=20, max_size=40))
def test_arbitrary_text_round_trips_through_file(spark, tmp_path_factory, texts):
    reviews_df = make_df(
        spark, REVIEWS, [(n, "r", *values) for n, values in enumerate(texts)]
    )
    output_path = write_files(
        reviews_df, REVIEW_FILE, str(tmp_path_factory.getbasetemp() / "export")
    )
    expected = [
        (n, "r", *(text or None for text in values)) for n, values in enumerate(texts)
    ]
    assert collect_rows(read_files(spark, REVIEW_FILE, output_path)) == expected

    records_df = make_df(
        spark,
        REVIEWS,
        [(n, format_record(values, "|")) for n, values in enumerate(texts)],
    )
    split_df = records_df.select("movie_id", split_record(F.col("review_id"), "|"))
    assert collect_rows(split_df) == [
        (n, list(values)) for n, values in enumerate(texts)
    ]


def test_split_record_rejects_malformed_quoting_and_handles_large_records(spark):
    large_field = 'a"|\n' * 200_000
    malformed_records = [
        '1|"open',
        '1|in"side',
        '1|"closed"early',
        '1| "late"',
        "1|bare\n",
        "1|bare\r",
    ]
    records_df = make_df(
        spark,
        REVIEWS,
        enumerate([*malformed_records, format_record(["1", large_field], "|")]),
    )
    split_rows = collect_rows(
        records_df.select("movie_id", split_record(F.col("review_id"), "|"))
    )
    assert [fields for _, fields in split_rows] == [
        *(None for _ in malformed_records),
        ["1", large_field],
    ]


@pytest.mark.parametrize(
    "record", ["1|r|a|b", "1|r|a|b|c|d", "one|r|a|b|c", '1|r|"a"x|b|c']
)
def test_strict_read_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "reviews.txt").write_text(f"0|r|a|b|c\n{record}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_files(spark, REVIEW_FILE, str(tmp_path)).collect()


def test_movie_export_distinguishes_null_empty_string_and_literal_null_token(
    spark, tmp_path
):
    movie = (
        1,
        r"\N",
        "",
        True,
        None,
        None,
        ' a~"b" ',
        " c ",
        date(987, 6, 5),
        "\\",
        False,
    )
    records_df = with_record_text(make_df(spark, MOVIE, [movie]), MOVIE_EXPORT)
    expected = r'1~"\N"~~True~\N~\N~" a~""b"" "~ c ~0987-06-05~\~False'
    assert collect_rows(records_df, "record_text") == [(expected,)]

    output_path = write_files(make_df(spark, MOVIE, [movie]), MOVIE_FILE, str(tmp_path))
    assert collect_rows(read_files(spark, MOVIE_FILE, output_path)) == [
        (*movie[:5], "", *movie[6:])
    ]
    movies = [movie, (2, "two\r\nlines~", *[None] * 9)]
    output_path = write_files(
        make_df(spark, MOVIE, movies), MOVIE_EXPORT, str(tmp_path)
    )
    assert collect_rows(read_files(spark, MOVIE_EXPORT, output_path)) == movies


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "movie").write_text("someone else's")
    with pytest.raises(FileExistsError):
        write_files(make_df(spark, MOVIE, [(1,)]), MOVIE_FILE, str(tmp_path))
    assert (tmp_path / "movie").read_text() == "someone else's"


def test_staging_preserves_order_when_records_span_input_splits(
    spark, warehouse, tmp_path
):
    records = [
        format_record([n, "r", "a", 'say\r\n"hi"\n\n' * (n % 40), "u"], "|")
        for n in range(90)
    ]
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "a.txt").write_bytes(
        "".join(f"{record}\r\n" for record in records[:80]).encode()
    )
    (input_dir / "b.txt").write_bytes("\n".join(records[80:]).encode())
    warehouse.overwrite(STAGED_RECORDS, make_df(spark, STAGED_RECORDS, [(5, 5)]))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    try:
        staging.stage_files(warehouse, str(input_dir), "reviews", DAY)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    staged_rows = collect_rows(
        warehouse.read(STAGED_RECORDS), "record_id", "file_id", "record_text"
    )
    assert staged_rows[1:] == [
        (6 + n, 6 if n < 80 else 86, text) for n, text in enumerate(records)
    ]


def test_stray_or_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    lines = [f"{n}|{n}|Films|US" for n in range(1_000)]
    lines[3], lines[500] = '3|3|12" Films|US', '500|500|"Open|US'
    (tmp_path / "companies.txt").write_text("\n".join(lines))
    records_df = read_records(spark, str(tmp_path), "|")
    assert collect_rows(records_df, "record_no", "record_text") == list(
        enumerate(lines, start=1)
    )


def brute_force_split_records(lines: list[str], delimiter: str) -> list[tuple]:
    """Return (start, line count, text, is malformed) per record, using the shortest valid span."""
    field_pattern = rf'("([^"]|"")*"|[^{delimiter}"\r\n]*)'
    record_pattern = f"{field_pattern}([{delimiter}]{field_pattern})*"
    records, start = [], 0
    while start < len(lines):
        ends = range(start + 1, len(lines) + 1)
        candidates = ["\n".join(lines[start:end]).removesuffix("\r") for end in ends]
        valid_offsets = [
            n
            for n, candidate in enumerate(candidates)
            if re.fullmatch(record_pattern, candidate)
        ]
        end_offset = min(valid_offsets, default=0)
        records.append(
            (start, end_offset + 1, candidates[end_offset], not valid_offsets)
        )
        start += end_offset + 1
    return records


def test_lines_are_joined_into_shortest_valid_records_and_staged_idempotently(
    spark, tables
):
    rng = random.Random(0)
    fragments = ['"', '"', '""', "a", ",", "|", "\r", '","', '"|"', ""]
    files = {
        file_id: [
            "".join(rng.choices(fragments, k=rng.randrange(3)))
            for _ in range(5 * file_id)
        ]
        for file_id in range(30)
    }
    lines = [
        (file_id, 3 * n, text)
        for file_id, texts in files.items()
        for n, text in enumerate(texts)
    ]
    rng.shuffle(lines)
    file_metadata = [(file_id, "reviews", DAY) for file_id in files if file_id % 2]
    warehouse = WorkingCopy(
        spark, tables(load_file_lines=lines, load_files=file_metadata)
    )
    expected = [
        (file_id, record_no, 3 * start, *rest, "reviews" if file_id % 2 else None)
        for file_id, texts in files.items()
        for record_no, (start, *rest) in enumerate(
            brute_force_split_records(texts, ",|"[file_id % 2]), start=1
        )
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        staging.stage_file_lines(warehouse)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    staging.stage_file_lines(warehouse)
    assert (
        collect_rows(warehouse.read(SPLIT_RECORDS), *SPLIT_RECORDS.columns[:7])
        == expected
    )
    staged_texts = [text for *_, text in collect_rows(warehouse.read(STAGED_RECORDS))]
    assert staged_texts == [text for *_, text, _, target in expected if target]


def test_single_violation_rejects_entire_file(spark, warehouse):
    files = {
        1: ["1,1", "1,2"],
        2: ["2,1", "2,x"],
        3: ["3,1", "03,001"],
        4: ["4,1", "4"],
    }
    records = [
        (10 * file_id + n, file_id, "genre", DAY, None, text)
        for file_id, texts in files.items()
        for n, text in enumerate(texts)
    ]
    validation_df = bulk.verify_staged_files(
        warehouse, make_df(spark, STAGED_RECORDS, records)
    )
    assert collect_rows(validation_df.filter("accepted"), "file_id") == [(1,)]
    verified_df = warehouse.read(VERIFIED_RECORDS[GENRE_FILE])
    assert collect_rows(verified_df, "movie_id", "genre_id") == [(1, 1), (1, 2)]
    assert collect_rows(
        warehouse.read(QUARANTINED_RECORDS), "record_id", "fault"
    ) == sort_rows(
        [
            (21, "bad_bigint"),
            (41, "malformed"),
            *((n, "file_refused") for n in (20, 30, 31, 40)),
        ]
    )
