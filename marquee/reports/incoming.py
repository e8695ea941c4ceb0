"""Reports that flatten the raw API responses into rows, as a load would.

Each report returns the deduplicated rows whether or not a load would apply them, which shows what
is pending and why a table did or did not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.entries import get_latest_rows
from marquee.operators.listings import extract_genres, extract_snapshots
from marquee.operators.responses import decode_latest_responses
from marquee.operators.reviews import filter_with_results
from marquee.schema import API_RESPONSES, GENRE, TRACKED_COUNTRY_LIST
from marquee.sources import service
from marquee.sources.service import TableMapping
from marquee.sources.warehouse import Warehouse


def _read_deduplicated_rows(
    spark: SparkSession, root: str, mapping: TableMapping, *group_by: str
) -> DataFrame:
    responses = Warehouse(spark, root).read(API_RESPONSES)
    return get_latest_rows(
        decode_latest_responses(responses, mapping.endpoint), mapping, group_by
    )


def incoming_genre_names(spark: SparkSession, root: str) -> DataFrame:
    """Return the genre names from the API for each fetch date."""
    return _read_deduplicated_rows(spark, root, service.GENRE_MAPPING, "fetch_date")


def incoming_listings(spark: SparkSession, root: str) -> DataFrame:
    """Return the listed movies per fetch date and requested country, tracked or not."""
    return _read_deduplicated_rows(
        spark, root, service.LISTING_MAPPING, "country_code", "fetch_date"
    )


def incoming_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Return the tracked countries' listings with their country id and date."""
    warehouse = Warehouse(spark, root)
    responses = decode_latest_responses(warehouse.read(API_RESPONSES), service.LISTINGS)
    return extract_snapshots(responses, warehouse.read(TRACKED_COUNTRY_LIST))


def incoming_genres(spark: SparkSession, root: str) -> DataFrame:
    """Return the distinct movie-genre pairs in the tracked countries' listings across all dates."""
    warehouse = Warehouse(spark, root)
    responses = decode_latest_responses(warehouse.read(API_RESPONSES), service.LISTINGS)
    listing_genres = extract_genres(responses, warehouse.read(TRACKED_COUNTRY_LIST))
    return listing_genres.select(*GENRE.columns).distinct()


def incoming_movies(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest valid details for each movie, stored or not."""
    return _read_deduplicated_rows(spark, root, service.MOVIE_MAPPING)


def incoming_companies(spark: SparkSession, root: str) -> DataFrame:
    """Return the production companies from all movie details responses."""
    return _read_deduplicated_rows(spark, root, service.COMPANY_MAPPING)


def incoming_cast(spark: SparkSession, root: str) -> DataFrame:
    """Return the cast rows from all credits responses."""
    return _read_deduplicated_rows(spark, root, service.CAST_MAPPING)


def incoming_crew(spark: SparkSession, root: str) -> DataFrame:
    """Return the crew rows from all credits responses."""
    return _read_deduplicated_rows(spark, root, service.CREW_MAPPING)


def incoming_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Return the reviews from all pages that report results, whether or not the movie is stored."""
    responses = decode_latest_responses(
        Warehouse(spark, root).read(API_RESPONSES), service.REVIEW_PAGES
    )
    return get_latest_rows(filter_with_results(responses), service.REVIEW_MAPPING)
