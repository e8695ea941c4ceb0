"""Tests for decoding and flattening API responses. The malformed bodies are synthetic."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import functions as F

from marquee.bookkeeping import (
    QUARANTINED_RESPONSES,
    CREDITS_WORKLIST,
    QUARANTINED_ENTRIES,
)
from marquee.operators.entries import explode_entries, unfit_entries, get_latest_rows
from marquee.operators.responses import decode_latest_responses, decode
from marquee.plans.movies import load_production_companies
from marquee.plans.repairs import repair_missing_credits
from marquee.schema import API_RESPONSES, PRODUCTION_COMPANY
from marquee.sources import service
from marquee.sources.landing import write_landing_responses, read_landing_responses
from marquee.sources.warehouse import WorkingCopy
from tests.support import (
    DAY,
    MIDNIGHT,
    make_df,
    make_listing_response,
    make_response,
    collect_rows,
)

REASON_BY_BODY = {
    '{"results": []}': None,
    ' \n{"results": [null, {}, {"id": 1, "popularity": 2, "genre_ids": [null]}]}\n': None,
    '{"results": [], "error": {"unlisted": [1.5, "members"]}}': None,
    '{"results": null, "results": []}': None,
    None: "no_body",
    "": "no_body",
    " ": "not_json",
    "null": "not_json",
    '[{"results": []}]': "not_json",
    '{"results": []': "not_json",
    '{"results": []} more': "not_json",
    '{"results": []}{"results": []}': "not_json",
    '{"results": []},{"results": []}': "not_json",
    '{"results": []}]}': "not_json",
    '{"results": []}],"other":[{}': "not_json",
    '{"results": [],}': "not_json",
    "{'results': []}": "not_json",
    '{"results": [{"popularity": NaN}]}': "not_json",
    '{"results": [], "note": "raw\ttab"}': "not_json",
    '{"results": "n/a", "cut': "not_json",
    '{"results": ""}': "wrong_type",
    '{"results": {}}': "wrong_type",
    '{"results": [[]]}': "wrong_type",
    '{"results": [{"id": "1"}]}': "wrong_type",
    '{"results": [{"id": 1.5}]}': "wrong_type",
    '{"results": [{"id": 9223372036854775808}]}': "wrong_type",
    '{"results": [{"popularity": "NaN"}]}': "wrong_type",
    '{"results": [{"popularity": 1e999}]}': "wrong_type",
    '{"results": [{"id": 1}, {"genre_ids": [1, true]}]}': "wrong_type",
    "{}": "missing_member",
    '{"results": null}': "missing_member",
    '{"Results": []}': "missing_member",
    '{"status_code": 429}': "missing_member",
}


def decode_test_responses(spark, mapping, *responses):
    return decode_latest_responses(
        make_df(spark, API_RESPONSES, responses), mapping.endpoint
    )


def test_decode_assigns_first_matching_rejection_reason(spark):
    responses = [
        make_response(response_id, "now_playing", body)
        for response_id, body in enumerate(REASON_BY_BODY)
    ]
    decoded_df = decode(
        make_df(spark, API_RESPONSES, [*responses, make_response(99, "trailers", "?")])
    )
    assert dict(collect_rows(decoded_df, "body", "reason")) == REASON_BY_BODY | {
        "?": "unknown_endpoint"
    }


def test_deduplication_prefers_lowest_page_of_latest_valid_responses(spark):
    listings_df = decode_test_responses(
        spark,
        service.LISTING_MAPPING,
        make_listing_response(
            1, {"id": 1, "popularity": 1}, {"id": 2}, fetched_at=MIDNIGHT
        ),
        make_listing_response(
            2,
            {"id": 1, "popularity": 2},
            {"id": 1, "popularity": 3},
            fetched_at=MIDNIGHT,
        ),
        make_listing_response(3, {"id": 1, "popularity": 4}, page=2),
        make_listing_response(4, {"id": "n/a"}),
    )
    assert collect_rows(get_latest_rows(listings_df, service.LISTING_MAPPING)) == [
        (1, None, None, 2.0)
    ]


def test_details_distinguish_null_empty_string_and_literal_none(spark):
    release_dates = ["", None, "2019", "2019-02-30", "2019-06-05\n", "2019-06-05"]
    body = {
        "id": 9,
        "title": "None",
        "homepage": None,
        "tagline": "",
        "status": {"a": [1]},
    }
    responses = (
        make_response(
            movie_id,
            "details",
            body | {"release_date": release_date},
            movie_id=movie_id,
        )
        for movie_id, release_date in enumerate(release_dates)
    )
    entries_df = explode_entries(
        decode_test_responses(spark, service.MOVIE_MAPPING, *responses),
        service.MOVIE_MAPPING,
    )
    text_values = collect_rows(
        entries_df, "title", "homepage", "overview", "tagline", "status"
    )
    assert set(text_values) == {("None", None, None, "", '{"a":[1]}')}
    assert collect_rows(entries_df, "movie_id", "release_date", "fault") == [
        (0, None, None),
        (1, None, None),
        *((movie_id, None, "bad_date") for movie_id in (2, 3, 4)),
        (5, date(2019, 6, 5), None),
    ]


def test_deduplication_keeps_first_valid_entry_per_key(spark):
    crew = [
        {"credit_id": "c", "name": "🎬" * 51},
        {"credit_id": "c  ", "name": "🎬" * 50 + " "},
        {"credit_id": "c"},
        {"name": "🎬" * 51},
    ]
    response = make_response(1, "credits", {"cast": [], "crew": crew}, movie_id=1)
    credits_df = decode_test_responses(spark, service.CREW_MAPPING, response, response)
    rejected = collect_rows(
        unfit_entries(credits_df, [service.CREW_MAPPING]), "entry_no", "reason", "entry"
    )
    assert [
        (entry_no, reason, json.loads(entry)) for entry_no, reason, entry in rejected
    ] == [
        (1, "too_wide", crew[0]),
        (3, "repeated_key", crew[2]),
        (4, "null_key", crew[3]),
    ]
    latest_df = get_latest_rows(credits_df, service.CREW_MAPPING)
    assert collect_rows(latest_df, "credit_id", "name") == [("c", crew[1]["name"])]


def test_production_companies_are_loaded_for_every_missing_movie(spark, tables):
    companies = [
        {"id": 1, "name": "NULL", "origin_country": "US "},
        {},
        {"name": "No id"},
    ]
    details = {"id": 0, "production_companies": companies}
    root = tables(
        now_playing=[(1, 1, DAY), (2, 1, DAY)],
        api_responses=[
            *(
                make_response(movie_id, "details", details, movie_id=movie_id)
                for movie_id in (1, 2)
            ),
            make_response(3, "details", "<html>", movie_id=1),
        ],
    )
    warehouse = WorkingCopy(spark, root)
    for _ in range(2):
        load_production_companies(warehouse, warehouse.read(API_RESPONSES))
    assert collect_rows(warehouse.read(PRODUCTION_COMPANY)) == [
        (m, 1, "NULL", "US") for m in (1, 2)
    ]
    assert collect_rows(
        warehouse.read(QUARANTINED_ENTRIES), "response_id", "entry_no"
    ) == [(1, 3), (2, 3)]
    assert collect_rows(warehouse.read(QUARANTINED_RESPONSES), "body", "reason") == [
        ("<html>", "not_json")
    ]


def test_repair_requests_credits_for_movies_without_a_response(spark, tables):
    response = make_response(1, "credits", {"cast": [{"cast_id": 1}]}, movie_id=1)
    warehouse = WorkingCopy(spark, tables(movie=[(1,), (2,)], api_responses=[response]))
    repaired_df = repair_missing_credits(warehouse, warehouse.read(API_RESPONSES))
    assert collect_rows(repaired_df) == [(1, 1, 1, 0), (2, None, 0, 0)]
    requests = collect_rows(warehouse.read(CREDITS_WORKLIST), "request")
    assert requests == [("movie/2/credits?language=en-US",)]


def test_landing_read_prunes_endpoint_and_date_partitions(spark, tmp_path):
    responses = [
        make_listing_response(1),
        make_listing_response(2, fetch_date=date(2019, 7, 1)),
        make_response(3, "reviews", ""),
    ]
    write_landing_responses(make_df(spark, API_RESPONSES, responses), str(tmp_path))
    for pruned_partition in (
        "endpoint=reviews/*",
        "endpoint=now_playing/fetch_date=2019-07-01",
    ):
        (next(tmp_path.glob(pruned_partition)) / "unreadable.json").write_text(
            "not a response\n"
        )

    partition_filter = (F.col("endpoint") == "now_playing") & (
        F.col("fetch_date") == DAY
    )
    assert collect_rows(
        read_landing_responses(spark, str(tmp_path)).filter(partition_filter),
        "response_id",
    ) == [(1,)]
