"""Operational tables maintained alongside the data: quarantine, worklists and job state.

Each table is created on first write.
"""

from __future__ import annotations

from dataclasses import replace

from marquee.schema import (
    API_RESPONSES,
    LOAD_FILES,
    MONTHLY_COUNTS,
    REVIEWS,
    STAGED_RECORDS,
    Field,
    Table,
)
from marquee.sources.layouts import LAYOUTS
from marquee.sources.service import LISTINGS, REQUEST_KEY


def _fields_without(table: Table, name: str) -> tuple[Field, ...]:
    return tuple(field for field in table.fields if field.name != name)


QUARANTINED_RESPONSES = Table(
    "quarantined_responses",
    (*API_RESPONSES.fields, Field("reason", "string")),
    key=("response_id",),
    partition_by="fetch_date",
)

# Each entry is stored as a JSON string, with the movie or country it was requested for.
QUARANTINED_ENTRIES = Table(
    "quarantined_entries",
    (
        Field("response_id", "bigint"),
        Field("target_table", "string"),
        Field("entry_no", "int"),
        Field("reason", "string"),
        Field("fetch_date", "date"),
        Field("movie_id", "bigint"),
        Field("country_code", "string"),
        Field("entry", "string"),
    ),
    key=("response_id", "target_table", "entry_no"),
    partition_by="fetch_date",
)

QUARANTINED_RECORDS = Table(
    "quarantined_records",
    (*STAGED_RECORDS.fields, Field("fault", "string")),
    key=("record_id",),
)

# One table per layout, holding the typed rows of the load files that passed validation.
VERIFIED_RECORDS = {
    layout: Table(
        f"verified_{layout.table.name}",
        (*_fields_without(STAGED_RECORDS, "record_text"), *layout.table.fields),
        key=("record_id",),
    )
    for layout in LAYOUTS
}

# Records parsed from raw load files, each with its source line range.
SPLIT_RECORDS = Table(
    "split_records",
    (
        Field("file_id", "bigint"),
        Field("record_no", "bigint"),
        Field("first_line", "bigint"),
        Field("line_count", "bigint"),
        Field("record_text", "string"),
        Field("broken", "boolean"),
        *_fields_without(LOAD_FILES, "file_id"),
    ),
    key=("file_id", "record_no"),
)

# Staged files that have already been applied or rejected, so that later loads skip them.
# Only verified loads populate `new_rows`, the number of records whose key was not yet stored.
LOADED_FILES = Table(
    "loaded_files",
    (
        Field("file_id", "bigint"),
        Field("target_table", "string"),
        Field("load_no", "int"),
        Field("applied", "boolean"),
        Field("records", "bigint"),
        Field("new_rows", "bigint"),
    ),
    key=("file_id", "target_table"),
)

# Snapshot dates of movies missing from the movie table. A row with a null `movie_id` instead
# records the last-modified time of that date's snapshots as of when this table was written.
MISSING_MOVIE_SIGHTINGS = Table(
    "missing_movie_sightings",
    (
        Field("now_playing_date", "date"),
        Field("movie_id", "bigint"),
        Field("changed", "bigint"),
    ),
    key=("now_playing_date", "movie_id"),
)

# The load plan for each missing movie in an unfinished catch-up over a date range.
PLANNED_ARRIVALS = Table(
    "planned_arrivals",
    (
        Field("movie_id", "bigint"),
        Field("added_on", "date"),
        Field("has_played", "boolean"),
        Field("first_day", "date"),
        Field("last_day", "date"),
    ),
    key=("movie_id",),
)

# Movies whose credits may have been partially written by an unfinished repair.
PENDING_REPAIRS = Table(
    "pending_repairs", (Field("movie_id", "bigint"),), key=("movie_id",)
)

# Tracked countries that had no valid listing response when the date was loaded.
UNANSWERED_LISTINGS = Table(
    "unanswered_listings",
    (
        Field("fetch_date", "date"),
        Field("country_id", "bigint"),
        Field("country_code", "string"),
    ),
    key=("fetch_date", "country_id"),
    partition_by="fetch_date",
)

# Partitioned by endpoint so the missing-movie and review worklists can be consumed separately.
FETCH_WORKLIST = Table(
    "fetch_worklist",
    (
        Field("request", "string"),
        Field("endpoint", "string"),
        Field("movie_id", "bigint"),
        Field("country_code", "string"),
    ),
    key=("request",),
    partition_by="endpoint",
)

CREDITS_WORKLIST = replace(FETCH_WORKLIST, name="credits_worklist", partition_by=None)

RETRY_WORKLIST = Table(
    "retry_worklist",
    (
        *map(API_RESPONSES.field, REQUEST_KEY),
        Field("attempts", "bigint"),
        Field("last_attempt_at", "timestamp"),
        Field("last_status", "bigint"),
    ),
    key=REQUEST_KEY,
)

NEW_MOVIE_REQUESTS = Table(
    "new_movie_requests",
    (
        Field("movie_id", "bigint"),
        Field("endpoint", "string"),
        Field("request_path", "string"),
    ),
    key=("movie_id", "endpoint"),
)

MONTH_TO_DATE = replace(
    MONTHLY_COUNTS,
    name="month_to_date_movie_count",
    fields=(*MONTHLY_COUNTS.fields, Field("as_of", "date")),
)

_RESPONSE_FIELDS = (Field("response_id", "bigint"), Field("fetched_at", "timestamp"))

# The UTC date of the row's timestamp.
_DAY_FIELD = Field("day", "date")

READY_MOVIES = Table(
    "ready_movies",
    (
        Field("details_response_id", "bigint"),
        Field("credits_response_id", "bigint"),
        Field("movie_id", "bigint"),
        Field("ready_at", "timestamp"),
        _DAY_FIELD,
    ),
    key=("details_response_id", "credits_response_id"),
    partition_by="day",
)

FETCH_HEALTH = Table(
    "fetch_health",
    (
        Field("hour_start", "timestamp"),
        Field("responses", "bigint"),
        Field("bad_responses", "bigint"),
        Field("peak_per_second", "bigint"),
        Field("seconds_over_limit", "bigint"),
        _DAY_FIELD,
    ),
    key=("hour_start",),
    partition_by="day",
)

# All responses streamed so far.
FETCH_LOG = Table(
    "fetch_log",
    (*_RESPONSE_FIELDS, Field("is_bad", "boolean"), _DAY_FIELD),
    key=("response_id",),
    partition_by="day",
)

# Valid details and credits responses processed so far.
PAIRING_LOG = Table(
    "pairing_log",
    (
        *_RESPONSE_FIELDS,
        Field("movie_id", "bigint"),
        Field("endpoint", "string"),
        _DAY_FIELD,
    ),
    key=("response_id",),
    partition_by="day",
)

# Valid listing responses so far, decoded. Each date's snapshots are derived from its partition.
LISTING_LOG = Table(
    "listing_log",
    (
        *_fields_without(API_RESPONSES, "body"),
        Field(LISTINGS.name, f"struct<{LISTINGS.members}>"),
    ),
    key=("response_id",),
    partition_by="fetch_date",
)

# The source response for the stored version of each streamed review.
REVIEW_VERSIONS = Table(
    "review_versions",
    (*map(REVIEWS.field, REVIEWS.key), *_RESPONSE_FIELDS),
    key=REVIEWS.key,
    bucket_by=REVIEWS.key,
    updated=True,
)

BOOKKEEPING_TABLES = (
    QUARANTINED_RESPONSES,
    QUARANTINED_ENTRIES,
    QUARANTINED_RECORDS,
    *VERIFIED_RECORDS.values(),
    SPLIT_RECORDS,
    LOADED_FILES,
    MISSING_MOVIE_SIGHTINGS,
    PLANNED_ARRIVALS,
    PENDING_REPAIRS,
    UNANSWERED_LISTINGS,
    FETCH_WORKLIST,
    CREDITS_WORKLIST,
    RETRY_WORKLIST,
    NEW_MOVIE_REQUESTS,
    MONTH_TO_DATE,
    READY_MOVIES,
    FETCH_HEALTH,
    FETCH_LOG,
    PAIRING_LOG,
    LISTING_LOG,
    REVIEW_VERSIONS,
)
