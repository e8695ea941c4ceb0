"""Incrementally track the dates on which missing movies played, avoiding a full snapshot scan.

The daily run writes a summary that includes the modification time of each date partition. The
next run reads only the partitions that another job has modified since.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.bookkeeping import MISSING_MOVIE_SIGHTINGS
from marquee.operators.columns import union_all
from marquee.schema import MOVIE, NOW_PLAYING
from marquee.sources.warehouse import Warehouse

_DATE_COLUMN = "now_playing_date"


def _get_missing_movie_dates(snapshots: DataFrame, movies: DataFrame) -> DataFrame:
    return (
        snapshots.select("movie_id", _DATE_COLUMN)
        .distinct()
        .join(movies, "movie_id", "left_anti")
    )


def read_missing_movie_dates(warehouse: Warehouse) -> DataFrame:
    """Return the distinct `movie_id` and `now_playing_date` pairs of missing movies' snapshots."""
    partitions = (
        warehouse.folders(NOW_PLAYING)
        if warehouse.exists(MISSING_MOVIE_SIGHTINGS)
        else {}
    )
    if not partitions:
        return _get_missing_movie_dates(
            warehouse.read(NOW_PLAYING), warehouse.read(MOVIE)
        )
    summary = warehouse.read(MISSING_MOVIE_SIGHTINGS)
    is_marker = F.col("movie_id").isNull()
    saved_mtimes = dict(
        summary.filter(is_marker).select(_DATE_COLUMN, "changed").collect()
    )
    current_mtimes = {
        date.fromisoformat(day): mtime for day, mtime in partitions.items()
    }
    unchanged_dates = [
        day for day, mtime in current_mtimes.items() if saved_mtimes.get(day) == mtime
    ]
    unchanged_rows = summary.filter(
        ~is_marker & F.col(_DATE_COLUMN).isin(unchanged_dates)
    )
    changed_rows = warehouse.read(NOW_PLAYING, current_mtimes.keys() - unchanged_dates)
    return _get_missing_movie_dates(
        union_all([unchanged_rows, changed_rows]), warehouse.read(MOVIE)
    )


def write_missing_movie_dates(
    warehouse: Warehouse, snapshots: DataFrame, movies: DataFrame
) -> None:
    """Overwrite the summary. `snapshots` must include all current rows for the missing movies."""
    partition_mtimes = F.from_json(
        F.lit(json.dumps(warehouse.folders(NOW_PLAYING))), "map<string, bigint>"
    )
    one_row = warehouse.spark.range(1, numPartitions=1)
    markers = one_row.select(F.explode(partition_mtimes).alias(_DATE_COLUMN, "changed"))
    dfs = [
        _get_missing_movie_dates(snapshots, movies),
        markers.withColumn(_DATE_COLUMN, F.to_date(_DATE_COLUMN)),
    ]
    warehouse.overwrite(MISSING_MOVIE_SIGHTINGS, union_all(dfs))
