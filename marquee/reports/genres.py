"""Reports on now-playing movies by genre."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.entries import get_latest_rows
from marquee.operators.listings import extract_genres
from marquee.operators.ranking import max_by_key, top_n_per_group
from marquee.operators.responses import PER_ENDPOINT, decode_latest_responses
from marquee.reports.scope import (
    COUNTRY_DAY,
    COUNTRY_MONTH,
    filter_by_values,
    aggregate_monthly_listings,
    filter_to_stored_movies,
    read_tracked_snapshots,
)
from marquee.schema import (
    API_RESPONSES,
    GENRE,
    GENRE_TYPE,
    MOVIE,
    NOW_PLAYING,
    TRACKED_COUNTRY_LIST,
)
from marquee.sources.service import GENRE_MAPPING, GENRE_LIST, LISTINGS
from marquee.sources.warehouse import Warehouse


def _count_movies(listings: DataFrame) -> DataFrame:
    """Count distinct movies per country, day and genre name, merging ids that share a name."""
    by_name = listings.groupBy(*COUNTRY_DAY, "genre_name")
    return by_name.agg(F.count_distinct("movie_id").alias("movie_count"))


def genre_counts(
    spark: SparkSession,
    root: str,
    country: str | None = None,
    day: date | None = None,
    genre: str | None = None,
) -> DataFrame:
    """Count the stored movies playing per country, day and genre, sorted by descending count."""
    warehouse = Warehouse(spark, root)
    genre_names = filter_by_values(warehouse.read(GENRE_TYPE), genre_name=genre)
    genres = warehouse.read(GENRE).join(genre_names, "genre_id")
    snapshots = read_tracked_snapshots(warehouse, country, day).join(genres, "movie_id")
    counts = _count_movies(snapshots.join(warehouse.read(MOVIE), "movie_id"))
    return counts.orderBy(
        F.desc("movie_count"), *COUNTRY_DAY, F.asc_nulls_last("genre_name")
    )


def genre_daily_counts(spark: SparkSession, root: str, genre: str) -> DataFrame:
    """Count the stored movies of one genre playing per country and day."""
    return genre_counts(spark, root, country=None, day=None, genre=genre)


def genre_counts_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Count movies per country, day and genre from the raw listing responses, before any load."""
    warehouse = Warehouse(spark, root)
    responses = warehouse.read(API_RESPONSES)
    listing_genres = extract_genres(
        decode_latest_responses(responses, LISTINGS),
        warehouse.read(TRACKED_COUNTRY_LIST),
    )
    genre_names = get_latest_rows(
        decode_latest_responses(responses, GENRE_LIST, PER_ENDPOINT), GENRE_MAPPING
    )
    listings = listing_genres.withColumnRenamed("fetch_date", "now_playing_date")
    return _count_movies(listings.join(genre_names, "genre_id"))


def genre_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Count distinct stored movies by month, country and genre, with subtotals and a grand total.

    `depth` is the number of those columns that a row is grouped by. It distinguishes a null genre
    name from a subtotal.
    """
    warehouse = Warehouse(spark, root)
    genres = warehouse.read(GENRE).join(warehouse.read(GENRE_TYPE), "genre_id")
    listings = aggregate_monthly_listings(warehouse).join(
        filter_to_stored_movies(genres, warehouse), "movie_id"
    )
    rollup_columns = [*COUNTRY_MONTH, "genre_name"]
    counts = listings.rollup(*rollup_columns).agg(
        (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count_distinct("movie_id").alias("movie_count"),
    )
    return counts.select("depth", *rollup_columns, "movie_count")


def top_rated_by_genre(
    spark: SparkSession, root: str, places: int = 10, least_votes: int = 10
) -> DataFrame:
    """Return the top-rated stored movies in each genre, ranked by their latest votes."""
    warehouse = Warehouse(spark, root)
    vote_columns = ["vote_average", "vote_count"]
    ratings = warehouse.read(NOW_PLAYING).drop("popularity")
    ratings = ratings.filter("vote_average IS NOT NULL AND vote_count IS NOT NULL")
    latest_ratings = max_by_key(
        ratings, ["movie_id"], "now_playing_date", F.bitwise_not("country_id")
    )
    movies = latest_ratings.filter(F.col("vote_count") >= least_votes).join(
        warehouse.read(MOVIE).select("movie_id", "title"), "movie_id"
    )
    genres = warehouse.read(GENRE).join(warehouse.read(GENRE_TYPE), "genre_id")
    sort_order = [*map(F.desc, vote_columns), "movie_id"]
    top_movies = top_n_per_group(
        movies.join(genres, "movie_id"), ["genre_id"], sort_order, places
    )
    return top_movies.select(
        "genre_id", "place", "genre_name", "movie_id", "title", *vote_columns
    )
