"""Table definitions: columns, constraints and storage layout."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        type: The Spark SQL type.
        width: The maximum string length in code points, excluding trailing spaces.
        required: Whether the column is non-nullable. Key columns are always non-nullable.
        padded: Whether the column is a fixed-width code whose trailing spaces are trimmed on load.
    """

    name: str
    type: str
    width: int | None = None
    required: bool = False
    padded: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        key: The primary key. Parquet does not enforce it, so loads validate it before writing.
        partition_by: The partition column. Each partition can be read or overwritten
            independently.
        bucket_by: The columns hashed to assign a row's bucket, so that key lookups read only
            the matching buckets.
        updated: Whether rows are updated often. If so, each file gets its own directory and can
            be overwritten independently.
        empty_is_null: Whether incoming empty strings are stored as null.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    partition_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    updated: bool = False
    empty_is_null: bool = False

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return self.ddl_ending_in()

    def ddl_ending_in(self, *partition_columns: str | None) -> str:
        """Return the DDL schema with the given columns last, where Spark puts partition columns.

        A stream that starts before any partition directories exist must declare them last.
        """
        fields = sorted(self.fields, key=lambda field: field.name in partition_columns)
        return ", ".join(f"{field.name} {field.type}" for field in fields)


FULL_COUNTRY_LIST = Table(
    "full_country_list",
    (
        Field("country_code", "string", 2, required=True),
        Field("english_name", "string", 100),
        Field("country_id", "bigint"),
    ),
    key=("country_id",),
)

TRACKED_COUNTRY_LIST = Table(
    "tracked_country_list",
    (
        Field("country_id", "bigint"),
        Field("country_code", "string", 2, required=True),
        Field("initial_date_tracked", "date"),
    ),
    key=("country_id",),
)

CURRENT_LANGUAGE = Table(
    "current_language",
    (Field("translation_id", "string", 5), Field("initial_date_tracked", "date")),
    key=("translation_id",),
)

GENRE_TYPE = Table(
    "genre_type",
    (Field("genre_id", "bigint"), Field("genre_name", "string", 50)),
    key=("genre_id",),
)

_MEASURES = (
    Field("vote_count", "double"),
    Field("vote_average", "double"),
    Field("popularity", "double"),
)

NOW_PLAYING = Table(
    "now_playing",
    (
        Field("movie_id", "bigint"),
        Field("country_id", "bigint"),
        Field("now_playing_date", "date"),
        *_MEASURES,
    ),
    key=("movie_id", "country_id", "now_playing_date"),
    partition_by="now_playing_date",
)

# An incoming snapshot, before the country and date it was fetched for are added.
LISTING = Table(
    "now_playing", (Field("movie_id", "bigint"), *_MEASURES), key=("movie_id",)
)

MOVIE = Table(
    "movie",
    (
        Field("movie_id", "bigint"),
        Field("title", "string", 200),
        Field("overview", "string", 1000),
        Field("adult", "boolean"),
        Field("budget", "bigint"),
        Field("homepage", "string", 200),
        Field("imdb_id", "string", 50),
        Field("status", "string", 30),
        Field("release_date", "date"),
        Field("tagline", "string", 300),
        Field("video", "boolean"),
    ),
    key=("movie_id",),
    bucket_by=("movie_id",),
)

GENRE = Table(
    "genre",
    (Field("movie_id", "bigint"), Field("genre_id", "bigint")),
    key=("movie_id", "genre_id"),
    bucket_by=("movie_id",),
    updated=True,
)

PRODUCTION_COMPANY = Table(
    "production_company",
    (
        Field("movie_id", "bigint"),
        Field("company_id", "bigint"),
        Field("name", "string", 100),
        Field("origin_country", "string", 2, padded=True),
    ),
    key=("movie_id", "company_id"),
    bucket_by=("movie_id", "company_id"),
    empty_is_null=True,
)

MOVIE_CAST = Table(
    "movie_cast",
    (
        Field("movie_id", "bigint"),
        Field("cast_id", "bigint"),
        Field("person_id", "bigint"),
        Field("credit_id", "string", 25, padded=True),
        Field("gender", "int"),
        Field("name", "string", 50),
        Field("cast_order", "int"),
        Field("character_name", "string", 50),
    ),
    key=("movie_id", "cast_id"),
    bucket_by=("movie_id", "cast_id"),
)

CREW = Table(
    "crew",
    (
        Field("movie_id", "bigint"),
        Field("credit_id", "string", 25, padded=True),
        Field("person_id", "bigint"),
        Field("gender", "int"),
        Field("department", "string", 50),
        Field("job", "string", 50),
        Field("name", "string", 50),
    ),
    key=("movie_id", "credit_id"),
    bucket_by=("movie_id", "credit_id"),
)

REVIEWS = Table(
    "reviews",
    (
        Field("movie_id", "bigint"),
        Field("review_id", "string", 25, padded=True),
        Field("author", "string", 50),
        Field("review_text", "string"),
        Field("url", "string", 75),
    ),
    key=("movie_id", "review_id"),
    bucket_by=("movie_id", "review_id"),
    updated=True,
    empty_is_null=True,
)

MONTHLY_COUNTS = Table(
    "monthly_country_movie_count",
    (
        Field("year_month", "int"),
        Field("country", "string", 2),
        Field("number_of_movies", "int"),
    ),
    key=("year_month", "country"),
    partition_by="year_month",
)

# Tables written by the daily load.
DAILY_TABLES = (
    NOW_PLAYING,
    GENRE,
    MOVIE,
    PRODUCTION_COMPANY,
    MOVIE_CAST,
    CREW,
    REVIEWS,
)

# Tables read by reports and included in an import.
CONTENT_TABLES = (TRACKED_COUNTRY_LIST, GENRE_TYPE, *DAILY_TABLES)

WAREHOUSE_TABLES = (
    FULL_COUNTRY_LIST,
    CURRENT_LANGUAGE,
    *CONTENT_TABLES,
    MONTHLY_COUNTS,
)

# Raw input: one row per delivery of a movie API response. A response can be
# delivered more than once, and rows with the same response_id are duplicates.
API_RESPONSES = Table(
    "api_responses",
    (
        Field("response_id", "bigint"),
        Field("endpoint", "string"),
        Field("fetch_date", "date"),
        Field("movie_id", "bigint"),
        Field("country_code", "string"),
        Field("language", "string"),
        Field("page", "int"),
        Field("fetched_at", "timestamp"),
        Field("body", "string"),
    ),
    key=("response_id",),
)

# Raw input: one row per record of a headerless delimited load file, in write order.
STAGED_RECORDS = Table(
    "staged_records",
    (
        Field("record_id", "bigint"),
        Field("file_id", "bigint"),
        Field("target_table", "string"),
        Field("load_date", "date"),
        Field("country_id", "bigint"),
        Field("record_text", "string"),
    ),
    key=("record_id",),
)

# Raw input: load files not yet split into records, and their lines without the trailing LF.
LOAD_FILES = Table(
    "load_files",
    tuple(
        map(
            STAGED_RECORDS.field, ("file_id", "target_table", "load_date", "country_id")
        )
    ),
    key=("file_id",),
)

LOAD_FILE_LINES = Table(
    "load_file_lines",
    (Field("file_id", "bigint"), Field("line_no", "bigint"), Field("text", "string")),
    key=("file_id", "line_no"),
)
