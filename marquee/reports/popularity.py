"""Reports on movie popularity and ratings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import top_n_per_group
from marquee.reports.scope import (
    filter_by_values,
    filter_to_stored_movies,
    read_tracked_snapshots,
)
from marquee.schema import MOVIE, NOW_PLAYING
from marquee.sources.scratch import checkpointed
from marquee.sources.warehouse import Warehouse

# Grouping key: one chart per country and day.
_CHART_KEY = ["country_id", "now_playing_date"]


def movie_popularity(
    spark: SparkSession,
    root: str,
    title: str | None = None,
    day: date | None = None,
    country: str | None = None,
    title_like: str | None = None,
) -> DataFrame:
    """Return a movie's daily popularity, one row per distinct value across tracked countries."""
    warehouse = Warehouse(spark, root)
    movies = filter_by_values(warehouse.read(MOVIE), title=title)
    if title_like is not None:
        movies = movies.filter(F.col("title").like(title_like))
    playing = read_tracked_snapshots(warehouse, country, day).join(movies, "movie_id")
    return playing.select("title", "popularity", "now_playing_date").distinct()


def title_prefix_popularity(
    spark: SparkSession,
    root: str,
    title_like: str,
    country: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the popularity of titles matching a LIKE pattern, optionally for one country or day."""
    return movie_popularity(spark, root, None, day, country, title_like)


def _compute_previous_positions(
    chart: DataFrame, snapshots: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each chart entry's position on the previous day, if it had one.

    That position may be far outside the top N. Counting the stored movies that sort at or before
    the entry avoids ranking every movie for the country and day.
    """
    previous_day = snapshots.select(
        "country_id",
        F.date_add("now_playing_date", 1).alias("now_playing_date"),
        "movie_id",
        F.struct(-F.col("popularity"), "movie_id").alias("standing"),
    )
    entry_key = list(NOW_PLAYING.key)
    chart_entries = checkpointed(previous_day.join(chart, entry_key, "left_semi"))
    candidates = previous_day.withColumnsRenamed(
        {"movie_id": "rival_id", "standing": "rival_standing"}
    )
    at_or_above = chart_entries.join(candidates, _CHART_KEY).filter(
        "rival_standing <= standing"
    )
    stored = at_or_above.join(
        movies.select(F.col("movie_id").alias("rival_id")), "rival_id"
    )
    return stored.groupBy(*entry_key).agg(
        F.count("*").cast("int").alias("previous_place")
    )


def daily_chart(spark: SparkSession, root: str, places: int = 10) -> DataFrame:
    """Return the most popular stored movies per country and day, with previous-day positions."""
    warehouse = Warehouse(spark, root)
    movies = warehouse.read(MOVIE)
    columns = [*_CHART_KEY, "country_code", "movie_id", "popularity"]
    snapshots = (
        read_tracked_snapshots(warehouse)
        .filter("popularity IS NOT NULL")
        .select(*columns)
    )
    order_by = [F.desc("popularity"), "movie_id"]
    chart = checkpointed(
        top_n_per_group(
            filter_to_stored_movies(snapshots, warehouse), _CHART_KEY, order_by, places
        )
    )

    previous_positions = _compute_previous_positions(chart, snapshots, movies)
    enriched = chart.join(movies, "movie_id").join(
        previous_positions, list(NOW_PLAYING.key), "left"
    )
    return enriched.select(
        *_CHART_KEY,
        "place",
        "country_code",
        "movie_id",
        "title",
        "popularity",
        "previous_place",
    )


def popularity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Compute each movie's daily mean popularity, 7-day moving average and week-over-week ratio."""
    snapshots = (
        Warehouse(spark, root).read(NOW_PLAYING).filter("popularity IS NOT NULL")
    )
    by_day = snapshots.groupBy("movie_id", "now_playing_date")
    daily = by_day.agg(F.avg("popularity").alias("popularity"))
    # Each window partition has at most one row per calendar day.
    movie_window = Window.partitionBy("movie_id").orderBy(
        F.unix_date("now_playing_date")
    )
    popularity_7d_ago = F.max("popularity").over(movie_window.rangeBetween(-7, -7))
    return daily.withColumns(
        {
            "average_7d": F.avg("popularity").over(movie_window.rangeBetween(-6, 0)),
            "week_ratio": F.try_divide("popularity", popularity_7d_ago),
        }
    )


def popularity_after_release(
    spark: SparkSession, root: str, days_after: Sequence[int] = (7, 14, 28)
) -> DataFrame:
    """Return each released movie's latest daily peak popularity as of each `days_after` offset."""
    warehouse = Warehouse(spark, root)
    snapshots = warehouse.read(NOW_PLAYING).filter("popularity IS NOT NULL")
    by_day = snapshots.groupBy(
        "movie_id", F.col("now_playing_date").alias("observed_on")
    )
    daily = by_day.agg(F.max("popularity").alias("popularity"))
    released = warehouse.read(MOVIE).select("movie_id", "release_date").dropna()

    def popularity_as_of(days: int) -> Column:
        eligible_date = F.when(
            F.datediff("observed_on", "release_date") <= days, F.col("observed_on")
        )
        return F.struct(
            F.lit(days).alias("days_after"),
            F.max(eligible_date).alias("observed_on"),
            F.max_by("popularity", eligible_date).alias("popularity"),
        )

    by_movie = released.join(daily, "movie_id", "left").groupBy("movie_id")
    as_of_values = by_movie.agg(
        F.array(*map(popularity_as_of, days_after)).alias("marks")
    )
    return as_of_values.select("movie_id", F.inline("marks"))


def rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the SCD Type 2 history of ratings per movie and country.

    `valid_to` is exclusive: it is the first day of the next period, or null for the current one.
    """
    # A movie has at most one snapshot per calendar day in a country.
    window = Window.partitionBy("movie_id", "country_id").orderBy("now_playing_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rating = F.col("vote_average")
    snapshots = (
        Warehouse(spark, root)
        .read(NOW_PLAYING)
        .withColumns(
            {
                "position": F.row_number().over(window),
                "length": F.count("*").over(unbounded_window),
                "is_change": ~rating.eqNullSafe(F.lag(rating).over(window)),
            }
        )
    )
    period_starts = snapshots.filter((F.col("position") == 1) | F.col("is_change"))
    next_start = F.coalesce(F.lead("position").over(window), F.col("length") + 1)
    return period_starts.select(
        "movie_id",
        "country_id",
        F.col("now_playing_date").alias("valid_from"),
        F.lead("now_playing_date").over(window).alias("valid_to"),
        rating,
        (next_start - F.col("position")).alias("snapshot_rows"),
    )
