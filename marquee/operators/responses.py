"""Decode, validate and deduplicate landed API responses.

A request can have no response, or several that differ. A response is *valid* if its body is a
single JSON object that matches its endpoint's schema and has the required member. Deduplication
keeps the latest valid response per request, so a failed retry never hides an earlier success.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import is_json_object, parse_object
from marquee.functions.text import is_infinite
from marquee.operators.columns import any_of, with_pushdown_barrier
from marquee.operators.ranking import max_by_key
from marquee.schema import LISTING
from marquee.sources.service import ENDPOINTS, LISTINGS, REQUEST_KEY, Endpoint

# Deduplication keys: keep the latest response per request, per endpoint and movie, or per endpoint.
PER_REQUEST = REQUEST_KEY
PER_MOVIE = ("endpoint", "movie_id")
PER_ENDPOINT = ("endpoint",)

# Sort columns that order responses from oldest to newest.
RECENCY = ("fetched_at", "response_id")


def decode(
    responses: DataFrame, endpoints: Sequence[Endpoint] | None = None
) -> DataFrame:
    """Parse the responses from the given endpoints, or all responses by default.

    Adds one struct column per endpoint, named after it and holding its parsed bodies, plus a
    `reason` column. `reason` is null for a valid response, and otherwise the first applicable
    error of `unknown_endpoint`, `no_body`, `not_json`, `wrong_type` and `missing_member`.
    """
    if endpoints is not None:
        responses = responses.filter(
            F.col("endpoint").isin([e.name for e in endpoints])
        )
    parsed_columns, reason = _build_decode_columns(tuple(endpoints or ENDPOINTS))
    parsed = with_pushdown_barrier(responses, **parsed_columns)
    return with_pushdown_barrier(parsed, reason=reason)


@cache
def _build_decode_columns(
    endpoints: tuple[Endpoint, ...],
) -> tuple[dict[str, Column], Column]:
    endpoint, body = F.col("endpoint"), F.col("body")
    parsed_columns = {
        e.name: F.when(endpoint == e.name, parse_object(body, e.members))
        for e in endpoints
    }
    has_overflow = _has_infinite_measure() if LISTINGS in endpoints else F.lit(False)
    # Only bodies that failed to parse are reparsed, to distinguish syntax errors from type errors.
    reason = (
        F.when(~endpoint.isin(list(parsed_columns)), "unknown_endpoint")
        .when(has_overflow, "wrong_type")
        .when(any_of(F.col(e.name)[e.required].isNotNull() for e in endpoints), None)
        .when(any_of(F.col(e.name).isNotNull() for e in endpoints), "missing_member")
        .when(body.isNull() | (body == ""), "no_body")
        .when(is_json_object(body), "wrong_type")
        .otherwise("not_json")
    )
    return parsed_columns, reason


def _has_infinite_measure() -> Column:
    """Check whether a listing contains a number that overflows a double, such as 1e999."""
    measures = [field.name for field in LISTING.fields if field.type == "double"]
    listings = F.col(LISTINGS.name)["results"]
    return F.exists(
        listings, lambda entry: any_of(is_infinite(entry[m]) for m in measures)
    )


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded responses, without their raw bodies."""
    return decoded.filter(F.col("reason").isNull()).drop("reason", "body")


def filter_invalid(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull())


def get_latest_responses(
    responses: DataFrame, keys: Sequence[str] = PER_REQUEST
) -> DataFrame:
    return max_by_key(responses, keys, *RECENCY)


def decode_latest_responses(
    responses: DataFrame, endpoint: Endpoint, keys: Sequence[str] = PER_REQUEST
) -> DataFrame:
    """Decode one endpoint's responses and return the latest valid one per key."""
    return get_latest_responses(filter_valid(decode(responses, [endpoint])), keys)


def validate_and_deduplicate(
    responses: DataFrame,
    endpoints: Sequence[Endpoint] | None = None,
    keys: Sequence[str] = PER_REQUEST,
) -> DataFrame:
    """Return the latest valid response per key and one copy of each invalid response.

    Split the result with `filter_valid` and `filter_invalid`. Both sets share one parse and one
    shuffle, and raw bodies are shuffled only for invalid responses.
    """
    is_invalid = F.col("reason").isNotNull()
    decoded = decode(responses, endpoints).withColumns(
        {
            "body": F.when(is_invalid, F.col("body")),
            "bad_id": F.when(is_invalid, F.col("response_id")),
        }
    )
    return get_latest_responses(decoded, [*keys, "bad_id"]).drop("bad_id")


def get_latest_attempts(responses: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each request's latest response, valid or not, with its number of `attempts`.

    Additional `aggregates` are computed over all of the request's rows, including duplicates.
    """
    value_columns = [
        column for column in responses.columns if column not in PER_REQUEST
    ]
    latest = F.max_by(F.struct(*value_columns), F.struct(*RECENCY)).alias("last")
    # Count attempts separately, using only the IDs, so that bodies are shuffled just once.
    by_request = responses.withColumn("request", F.struct(*PER_REQUEST)).groupBy(
        "request"
    )
    attempt_counts = by_request.agg(F.count_distinct("response_id").alias("attempts"))
    summary = by_request.agg(latest, *aggregates).join(attempt_counts, "request")
    return summary.select("request.*", "last.*", *summary.columns[2:])


def collect_fetch_dates(responses: DataFrame) -> list[date]:
    """Collect the distinct fetch dates in ascending order."""
    return sorted(
        row.fetch_date for row in responses.select("fetch_date").distinct().collect()
    )
