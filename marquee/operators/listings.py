"""Extract snapshots and genres from listing responses, and find missing listings and movies."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import year_month
from marquee.operators.entries import get_valid_rows, get_latest_rows
from marquee.schema import NOW_PLAYING
from marquee.sources.service import LISTINGS, LISTING_MAPPING


def filter_tracked_countries(responses: DataFrame, countries: DataFrame) -> DataFrame:
    return responses.join(countries, "country_code", "left_semi")


def extract_snapshots(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one snapshot per listed movie, tracked country and fetch date."""
    tracked = filter_tracked_countries(responses, countries)
    listings = get_latest_rows(
        tracked, LISTING_MAPPING, per=("country_code", "fetch_date")
    )
    enriched = listings.join(countries, "country_code")
    return enriched.withColumnRenamed("fetch_date", "now_playing_date").select(
        *NOW_PLAYING.columns
    )


def extract_genres(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per genre ID of each valid entry in the tracked countries' listings."""
    entries = get_valid_rows(
        filter_tracked_countries(responses, countries), LISTING_MAPPING
    )
    genre_id = F.explode("entry.genre_ids").alias("genre_id")
    movie_genres = entries.select("country_code", "fetch_date", "movie_id", genre_id)
    return movie_genres.filter(F.col("genre_id").isNotNull())


def get_latest_genre_sets(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each movie's genres from the latest fetch date on which it was listed with any."""
    grouped = extract_genres(responses, countries).groupBy("movie_id", "genre_id")
    genre_dates = grouped.agg(F.max("fetch_date").alias("last_seen"))
    # The window is small: a movie now has one row per genre, however often it was listed.
    latest_date = F.max("last_seen").over(Window.partitionBy("movie_id"))
    current = genre_dates.withColumn("newest", latest_date).filter(
        F.col("last_seen") == F.col("newest")
    )
    return current.select("movie_id", "genre_id")


def find_changed_genre_sets(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming rows for movies whose genre set differs from the stored one."""
    keys = ["movie_id", "genre_id"]
    existing = stored.join(incoming, "movie_id", "left_semi").select(
        *keys, F.lit(-1).alias("change")
    )
    combined = existing.union(incoming.select(*keys, F.lit(1)))
    differences = (
        combined.groupBy(keys)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    return incoming.join(differences, "movie_id", "left_semi")


def find_countries_without_listings(
    responses: DataFrame, countries: DataFrame, fetch_dates: Collection[date]
) -> DataFrame:
    """Return the tracked countries with no valid listing response, for each fetch date."""
    expected = countries.withColumn("fetch_date", F.explode(F.lit(sorted(fetch_dates))))
    listings = responses.filter(F.col("endpoint") == LISTINGS.name)
    return expected.join(listings, ["country_code", "fetch_date"], "left_anti")


def find_missing_movie_ids(snapshots: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movie IDs in `snapshots` but not in `movies`, with their first and last seen dates."""
    date_ranges = snapshots.groupBy("movie_id").agg(
        F.min("now_playing_date").alias("first_seen"),
        F.max("now_playing_date").alias("last_seen"),
    )
    return date_ranges.join(movies, "movie_id", "left_anti")


def with_country_code(snapshots: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country_code` to snapshots, keeping only those for the given countries."""
    return snapshots.join(countries.select("country_id", "country_code"), "country_id")


def count_monthly_movies(snapshots: DataFrame, countries: DataFrame) -> DataFrame:
    """Count the distinct movies, stored or not, that played per month and tracked country code."""
    month = year_month("now_playing_date").alias("year_month")
    country = F.col("country_code").alias("country")
    movie_count = F.count_distinct("movie_id").cast("int").alias("number_of_movies")
    return (
        with_country_code(snapshots, countries).groupBy(month, country).agg(movie_count)
    )
