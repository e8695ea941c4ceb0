"""Build API requests for a fetcher to send. Requests contain no host or credentials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.columns import union_all
from marquee.sources.service import CREDITS, DETAILS, LISTINGS, REVIEW_PAGES, Endpoint


def build_movie_requests(movies: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Return one row per movie and endpoint, with its `request_path`."""
    requests = (
        F.struct(
            F.lit(endpoint.name).alias("endpoint"),
            F.format_string(endpoint.path, "movie_id").alias("request_path"),
        )
        for endpoint in endpoints
    )
    null_country = F.lit(None).cast("string").alias("country_code")
    return movies.select("movie_id", null_country, F.inline(F.array(*requests)))


def add_query_parameters(requests: DataFrame, language: str) -> DataFrame:
    """Replace `request_path` with `request`, appending the language and, if set, the region."""
    region = F.concat(F.lit("region="), "country_code")
    query_string = F.concat_ws("&", F.lit(f"language={language}"), region)
    request = F.concat_ws("?", "request_path", query_string)
    return requests.withColumn("request", request).drop("request_path")


def build_daily_requests(
    countries: DataFrame, missing_movies: DataFrame, movies: DataFrame, language: str
) -> DataFrame:
    """Build the daily API requests.

    Covers listings per tracked country, details and credits per missing movie, and reviews per movie.
    """
    country_codes = countries.select("country_code").distinct()
    listing_columns = {
        "endpoint": F.lit(LISTINGS.name),
        "request_path": F.lit(LISTINGS.path),
    }
    requests = [
        country_codes.withColumns(listing_columns),
        build_movie_requests(missing_movies, [DETAILS, CREDITS]),
        build_movie_requests(movies, [REVIEW_PAGES]),
    ]
    return add_query_parameters(union_all(requests), language)
