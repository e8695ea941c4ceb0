"""Count the movies that countries have in common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_shared_movies(
    df: DataFrame, country_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the shared `movie_count` for each country pair where `country_a <= country_b`.

    Avoids a self-join by reducing each movie to its set of two-letter country codes, which stays
    small regardless of row count. Movies with the same set are then counted together.
    """
    codes = F.sort_array(F.collect_set(country_column)).alias("codes")
    code_sets = (
        df.groupBy(*group_by, "movie_id").agg(codes).groupBy(*group_by, "codes").count()
    )
    exploded = code_sets.select(
        "*", F.posexplode("codes").alias("position", "country_a")
    )
    remaining_codes = F.slice("codes", F.col("position") + 1, F.size("codes"))
    pairs = exploded.withColumn("country_b", F.explode(remaining_codes))
    return pairs.groupBy(*group_by, "country_a", "country_b").agg(
        F.sum("count").alias("movie_count")
    )
