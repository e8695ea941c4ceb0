"""Layouts of headerless delimited load files, whose fields are matched by position."""

from __future__ import annotations

from dataclasses import dataclass

from marquee import schema
from marquee.schema import Table


@dataclass(frozen=True)
class Layout:
    """A table's file format, with fields in column order. A field equal to `null_token` is null."""

    table: Table
    separator: str
    null_token: str | None = None


LISTING_FILE = Layout(schema.LISTING, ",")
GENRE_FILE = Layout(schema.GENRE, ",")
MOVIE_FILE = Layout(schema.MOVIE, "~")
CAST_FILE = Layout(schema.MOVIE_CAST, "~")
CREW_FILE = Layout(schema.CREW, "~")
COMPANY_FILE = Layout(schema.PRODUCTION_COMPANY, "|", null_token="NULL")
REVIEW_FILE = Layout(schema.REVIEWS, "|")

LAYOUTS = (
    LISTING_FILE,
    GENRE_FILE,
    MOVIE_FILE,
    CAST_FILE,
    CREW_FILE,
    COMPANY_FILE,
    REVIEW_FILE,
)
