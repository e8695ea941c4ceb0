"""Determine the date on which each missing movie is added to the warehouse."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.columns import union_all
from marquee.operators.entries import get_valid_rows
from marquee.sources.service import CREDITS, MOVIE_MAPPING


def plan_movie_arrivals(
    responses: DataFrame,
    days: Collection[date],
    stored_snapshots: DataFrame,
    new_snapshots: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Determine when each missing movie would be added if `days` were loaded sequentially.

    A movie is added on the first day on which it has a valid details row, a credits response and
    a snapshot. Each day's run sees the new snapshots up to that day, plus the stored snapshots
    that no run has overwritten yet.

    Returns:
        One row per movie that has a snapshot but is not stored, with `added_on` (null if it is not
        added) and `has_played` (false if none of its snapshots remain after the load).
    """
    snapshot_date = F.col("now_playing_date")
    is_replaced = snapshot_date.isin(*days)
    all_snapshots = union_all(
        [
            new_snapshots.select("movie_id", snapshot_date.alias("listed_on")),
            stored_snapshots.select(
                "movie_id",
                F.when(is_replaced, snapshot_date).alias("replaced_on"),
                (~is_replaced).alias("is_kept"),
            ),
        ]
    )
    snapshot_summary = all_snapshots.groupBy("movie_id").agg(
        F.min("listed_on").alias("listed_on"),
        F.max("replaced_on").alias("replaced_on"),
        (F.count_if("is_kept") > 0).alias("is_kept"),
    )
    missing_movies = snapshot_summary.join(movies, "movie_id", "left_anti")

    join_keys = ["movie_id", "fetch_date"]
    credits_responses = responses.filter(F.col("endpoint") == CREDITS.name)
    complete_fetches = (
        get_valid_rows(responses, MOVIE_MAPPING)
        .select(*join_keys)
        .join(credits_responses, join_keys, "semi")
    )

    run_date = F.col("fetch_date")
    has_snapshot = (
        F.col("is_kept")
        | (F.col("listed_on") <= run_date)
        | (run_date < F.col("replaced_on"))
    )
    has_played = (F.col("is_kept") | F.col("listed_on").isNotNull()).alias("has_played")
    fetches_by_movie = missing_movies.join(
        complete_fetches, "movie_id", "left"
    ).groupBy("movie_id", has_played)
    return fetches_by_movie.agg(F.min(F.when(has_snapshot, run_date)).alias("added_on"))
