"""Movie API endpoints, their response schemas, and their mappings to warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from marquee import schema
from marquee.schema import Table

# The default request language for a new warehouse, and the API rate limit.
DEFAULT_LANGUAGE = "en-US"
REQUESTS_PER_SECOND = 4

# Responses that match on these columns (null-safe) are attempts at the same request.
REQUEST_KEY = ("endpoint", "fetch_date", "movie_id", "country_code", "page")


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint and its response schema.

    Attributes:
        path: The request path, with `%d` as a placeholder for the movie id.
        members: The DDL schema of the response fields that load jobs read.
        required: The field that a valid response body must contain. Error bodies lack it.
    """

    name: str
    path: str
    members: str
    required: str


GENRE_LIST = Endpoint(
    "genre_list",
    "genre/movie/list",
    "genres array<struct<id bigint, name string>>",
    required="genres",
)

LISTINGS = Endpoint(
    "now_playing",
    "movie/now_playing",
    """results array<struct<id bigint, vote_count double, vote_average double,
                            popularity double, genre_ids array<bigint>>>""",
    required="results",
)

DETAILS = Endpoint(
    "details",
    "movie/%d",
    """id bigint, title string, overview string, adult boolean, budget bigint, homepage string,
       imdb_id string, status string, release_date string, tagline string, video boolean,
       production_companies array<struct<id bigint, name string, origin_country string>>""",
    required="id",
)

CREDITS = Endpoint(
    "credits",
    "movie/%d/credits",
    """`cast` array<struct<cast_id bigint, id bigint, credit_id string, gender int, name string,
                           `order` int, `character` string>>,
       crew array<struct<credit_id string, id bigint, gender int, department string, job string,
                         name string>>""",
    required="cast",
)

REVIEW_PAGES = Endpoint(
    "reviews",
    "movie/%d/reviews",
    """total_results bigint,
       results array<struct<id string, author string, content string, url string>>""",
    required="results",
)

ENDPOINTS = (GENRE_LIST, LISTINGS, DETAILS, CREDITS, REVIEW_PAGES)


@dataclass(frozen=True)
class TableMapping:
    """Maps an endpoint's response bodies to the rows of one table.

    Attributes:
        entries: The array field to explode into rows, or None if the body is a single row.
        renamed: Column name to source field name, where the two differ. Unless mapped here,
            movie_id comes from the request.
    """

    endpoint: Endpoint
    table: Table
    entries: str | None
    renamed: Mapping[str, str] = field(default_factory=dict, compare=False)


GENRE_MAPPING = TableMapping(
    GENRE_LIST, schema.GENRE_TYPE, "genres", {"genre_id": "id", "genre_name": "name"}
)
LISTING_MAPPING = TableMapping(LISTINGS, schema.LISTING, "results", {"movie_id": "id"})
MOVIE_MAPPING = TableMapping(DETAILS, schema.MOVIE, None)
COMPANY_MAPPING = TableMapping(
    DETAILS, schema.PRODUCTION_COMPANY, "production_companies", {"company_id": "id"}
)
CAST_MAPPING = TableMapping(
    CREDITS,
    schema.MOVIE_CAST,
    "cast",
    {"person_id": "id", "cast_order": "order", "character_name": "character"},
)
CREW_MAPPING = TableMapping(CREDITS, schema.CREW, "crew", {"person_id": "id"})
REVIEW_MAPPING = TableMapping(
    REVIEW_PAGES,
    schema.REVIEWS,
    "results",
    {"review_id": "id", "review_text": "content"},
)

TABLE_MAPPINGS = (
    GENRE_MAPPING,
    LISTING_MAPPING,
    MOVIE_MAPPING,
    COMPANY_MAPPING,
    CAST_MAPPING,
    CREW_MAPPING,
    REVIEW_MAPPING,
)
