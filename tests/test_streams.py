"""Tests for streaming queries that read a landing directory and resume from checkpoints."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from marquee.bookkeeping import (
    QUARANTINED_RESPONSES,
    FETCH_HEALTH,
    MONTH_TO_DATE,
    NEW_MOVIE_REQUESTS,
    READY_MOVIES,
    REVIEW_VERSIONS,
)
from marquee.plans.drill import CrashingCopy
from marquee.schema import API_RESPONSES, NOW_PLAYING, REVIEWS
from marquee.sources.landing import write_landing_responses, stream_landing_responses
from marquee.sources.warehouse import WorkingCopy
from marquee.streaming import fetcher, loads, monthly
from marquee.streaming.runner import start
from tests.support import (
    DAY,
    MIDNIGHT,
    make_df,
    make_listing_response,
    make_response,
    collect_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes responses to the landing directory and runs a stream.

    The stream resumes from its checkpoint and stops once all available data is processed.
    """
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "checkpoint")

    def write_and_run(job, warehouse, *responses) -> None:
        if responses:
            write_landing_responses(
                make_df(spark, API_RESPONSES, responses), landing_dir
            )
        start(
            job(warehouse, stream_landing_responses(spark, landing_dir)), checkpoint_dir
        ).awaitTermination()

    return write_and_run


def make_review_page(response_id: int, **text_by_review_id: str) -> dict:
    results = [
        {"id": review_id, "content": text}
        for review_id, text in text_by_review_id.items()
    ]
    return make_response(
        response_id, "reviews", {"total_results": 9, "results": results}, movie_id=1
    )


def test_newer_listing_supersedes_older_listing(spark, tables, deliver):
    root = tables(
        tracked_country_list=[(1, "GB")], now_playing=[(9, 1, DAY - timedelta(1))]
    )
    warehouse = WorkingCopy(spark, root)
    first_page = make_listing_response(2, {"id": 1, "popularity": 1}, {"id": 2})
    second_page = make_listing_response(3, {"id": 1, "popularity": 2}, page=2)
    deliver(loads.stream_listings, warehouse, first_page, second_page)
    deliver(
        loads.stream_listings,
        warehouse,
        make_listing_response(4),
        make_listing_response(5, {"id": "n/a"}),
    )
    deliver(
        loads.stream_listings,
        warehouse,
        make_listing_response(1, {"id": 3}),
        first_page,
    )

    assert collect_rows(warehouse.read(NOW_PLAYING), "movie_id", "popularity") == [
        (1, 2.0),
        (9, None),
    ]
    assert collect_rows(warehouse.read(QUARANTINED_RESPONSES), "response_id") == [(5,)]


def test_review_batch_recovers_from_crash_between_writes(spark, tables, deliver):
    root = tables(movie=[(1,)], reviews=[(1, "kept", None, "stored")])
    crashing_warehouse = CrashingCopy(spark, root, crash_before=REVIEWS.name)
    with pytest.raises(StreamingQueryException, match="DrillCrash"):
        deliver(
            loads.stream_reviews, crashing_warehouse, make_review_page(2, edited="new")
        )
    assert crashing_warehouse.read(REVIEW_VERSIONS).count() == 1

    warehouse = WorkingCopy(spark, root, crashing_warehouse.root)
    deliver(
        loads.stream_reviews, warehouse, make_review_page(1, edited="old", late="old")
    )
    assert collect_rows(warehouse.read(REVIEWS), "review_id", "review_text") == [
        ("edited", "new"),
        ("kept", "stored"),
        ("late", "old"),
    ]


def test_details_and_credits_join_exactly_once_across_batches_midnight_and_crash(
    spark, tables, deliver
):
    def make_movie_response(response_id: int, endpoint: str, **offset: int) -> dict:
        fetched_at = MIDNIGHT + timedelta(**offset)
        return make_response(
            response_id,
            endpoint,
            {"id": 1, "cast": []},
            movie_id=1,
            fetched_at=fetched_at,
        )

    root = tables()
    details = make_movie_response(1, "details", hours=-1)
    crashing_warehouse = CrashingCopy(spark, root, crash_before=READY_MOVIES.name)
    with pytest.raises(StreamingQueryException, match="DrillCrash"):
        deliver(
            fetcher.stream_ready_movies,
            crashing_warehouse,
            details,
            make_movie_response(2, "credits", hours=-3),
        )

    warehouse = WorkingCopy(spark, root, crashing_warehouse.root)
    later_credits = make_movie_response(3, "credits", hours=1), make_movie_response(
        4, "credits", hours=1, microseconds=1
    )
    deliver(fetcher.stream_ready_movies, warehouse, details, *later_credits)
    pairs = collect_rows(warehouse.read(READY_MOVIES), *READY_MOVIES.key, "ready_at")
    assert pairs == [
        (1, 2, details["fetched_at"]),
        (1, 3, later_credits[0]["fetched_at"]),
    ]


def test_monthly_counts_include_late_arriving_snapshots(spark, tables, tmp_path):
    warehouse = WorkingCopy(spark, tables(tracked_country_list=[(1, "GB")]))
    january = date(2019, 1, 31)
    june = date(2019, 6, 1)
    for snapshots in ([(1, 1, january), (1, 1, june)], [(2, 1, january), (1, 1, DAY)]):
        warehouse.append(NOW_PLAYING, make_df(spark, NOW_PLAYING, snapshots))
        writer = monthly.stream_monthly_counts(warehouse, warehouse.stream(NOW_PLAYING))
        start(writer, str(tmp_path / "checkpoint")).awaitTermination()
    counts = collect_rows(warehouse.read(MONTH_TO_DATE))
    assert counts == [(201901, "GB", 2, january), (201906, "GB", 1, DAY)]


def test_unknown_movie_is_requested_once(spark, tables, deliver):
    warehouse = WorkingCopy(
        spark, tables(tracked_country_list=[(1, "GB")], movie=[(1,)])
    )
    deliver(
        fetcher.stream_new_movie_requests,
        warehouse,
        make_listing_response(1, {"id": 1}, {"id": 2}),
    )
    untracked_listing = make_listing_response(3, {"id": 3}, country_code="NZ")
    deliver(
        fetcher.stream_new_movie_requests,
        warehouse,
        make_listing_response(2, {"id": 2}),
        untracked_listing,
    )
    requests = collect_rows(warehouse.read(NEW_MOVIE_REQUESTS), "request_path")
    assert requests == [("movie/2",), ("movie/2/credits",)]


def test_fetch_health_stream_starts_on_empty_directory_and_deduplicates_responses(
    spark, warehouse, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    writer = fetcher.stream_fetch_health(
        warehouse, stream_landing_responses(spark, str(landing_dir))
    )
    query = start(writer, str(tmp_path / "checkpoint"), every="1 second")
    listings = [
        make_listing_response(response_id, fetched_at=MIDNIGHT)
        for response_id in range(5)
    ]
    try:
        for responses in (
            listings[:3],
            [*listings[2:], make_response(9, "reviews", None)],
        ):
            write_landing_responses(
                make_df(spark, API_RESPONSES, responses), str(landing_dir)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(warehouse.read(FETCH_HEALTH)) == [(MIDNIGHT, 6, 1, 5, 1, DAY)]
