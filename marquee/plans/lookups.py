"""Jobs that maintain the small lookup tables: countries, request language and genre names."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.columns import union_all
from marquee.operators.entries import get_latest_rows
from marquee.operators.responses import PER_ENDPOINT
from marquee.plans.quarantine import verified_answers
from marquee.schema import (
    API_RESPONSES,
    CURRENT_LANGUAGE,
    FULL_COUNTRY_LIST,
    GENRE,
    GENRE_TYPE,
    NOW_PLAYING,
    TRACKED_COUNTRY_LIST,
)
from marquee.sources.scratch import checkpointed, staged
from marquee.sources.service import GENRE_MAPPING, LISTINGS
from marquee.sources.warehouse import Warehouse, WorkingCopy, job

COUNTRY_CODE_PATTERN = "[A-Z]{2}"


def create_countries_df(
    spark: SparkSession, names_by_code: Mapping[str, str | None]
) -> DataFrame:
    """Build the input for `track_countries` from a mapping of country codes to English names."""
    country_map = F.map_from_arrays(
        F.lit(list(names_by_code)), F.lit(list(names_by_code.values()))
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(country_map.cast("map<string, string>")).alias(
            "country_code", "english_name"
        )
    )


def track_countries(warehouse: Warehouse, countries: DataFrame, run_date: date) -> None:
    """Start loading listings for the given countries, skipping those already tracked.

    Countries missing from the full country list are added to it first. They get consecutive ids
    in country code order, above the highest id in use, including ids found only in old snapshots.

    Args:
        countries: One row per country, with `country_code` and a nullable `english_name`. Codes
            that are not two uppercase letters are ignored.
    """
    tracked_countries = warehouse.read(TRACKED_COUNTRY_LIST)
    known_countries = warehouse.read_or_empty(FULL_COUNTRY_LIST)
    used_ids = union_all(
        df.select("country_id")
        for df in (known_countries, tracked_countries, warehouse.read(NOW_PLAYING))
    )
    max_id = used_ids.agg(F.max("country_id")).first()[0] or 0

    valid_countries = countries.filter(
        F.col("country_code").rlike(rf"\A{COUNTRY_CODE_PATTERN}\z")
    )
    with staged(
        valid_countries.join(tracked_countries, "country_code", "left_anti")
    ) as untracked:
        # An unpartitioned window is safe here because there are at most 26 * 26 codes.
        row_number = F.row_number().over(Window.orderBy("country_code")).cast("bigint")
        new_countries = untracked.join(known_countries, "country_code", "left_anti")
        warehouse.append(
            FULL_COUNTRY_LIST,
            new_countries.withColumn("country_id", row_number + max_id),
        )

        countries_to_track = warehouse.read(FULL_COUNTRY_LIST).join(
            untracked, "country_code", "left_semi"
        )
        tracking_rows = countries_to_track.withColumn(
            "initial_date_tracked", F.lit(run_date)
        )
        warehouse.append(TRACKED_COUNTRY_LIST, tracking_rows)


@job
def track_country(
    warehouse: Warehouse, code: str, run_date: date, name: str | None = None
) -> None:
    """Start loading listings for a single country, identified by its two-letter code."""
    if not re.fullmatch(COUNTRY_CODE_PATTERN, code):
        raise ValueError(f"a country code is two capital letters, not {code!r}")
    track_countries(
        warehouse, create_countries_df(warehouse.spark, {code: name}), run_date
    )


@job
def track_new_countries(
    warehouse: Warehouse, responses: DataFrame, run_date: date
) -> None:
    """Track every country that a listing was requested for."""
    listings = responses.filter(F.col("endpoint") == LISTINGS.name)
    codes = listings.select("country_code").distinct()
    countries = codes.withColumn("english_name", F.lit(None).cast("string"))
    track_countries(warehouse, countries, run_date)


@job
def set_language(warehouse: Warehouse, language: str, run_date: date) -> None:
    """Set the language used for API requests, such as en-US."""
    setting = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(language).alias("translation_id"),
        F.lit(run_date).alias("initial_date_tracked"),
    )
    warehouse.overwrite(CURRENT_LANGUAGE, setting)


def load_genre_lookup(warehouse: Warehouse, responses: DataFrame) -> None:
    """Overwrite the genre lookup from the latest valid response. Do nothing if there is none."""
    with verified_answers(
        warehouse, responses, [GENRE_MAPPING], per=PER_ENDPOINT
    ) as valid_responses:
        if not valid_responses.isEmpty():
            warehouse.overwrite(
                GENRE_TYPE, get_latest_rows(valid_responses, GENRE_MAPPING)
            )


@job
def reload_genre_lookup(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Reload the genre lookup and return each genre's `change` type and movie count."""

    def read_genre_names(alias: str) -> DataFrame:
        return warehouse.read(GENRE_TYPE).select(
            "genre_id", F.struct("genre_name").alias(alias)
        )

    old_names = checkpointed(read_genre_names("old"))
    load_genre_lookup(warehouse, responses)
    comparison = old_names.join(read_genre_names("new"), "genre_id", "full")

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old.genre_name.eqNullSafe(new.genre_name), "same")
        .otherwise("renamed")
    )
    movie_counts = warehouse.read(GENRE).groupBy("genre_id").count()
    return comparison.join(movie_counts, "genre_id", "left").select(
        "genre_id",
        old.genre_name.alias("old_name"),
        new.genre_name.alias("new_name"),
        change_type.alias("change"),
        F.coalesce("count", F.lit(0)).alias("movie_count"),
    )


def preview_track_new_countries(
    spark: SparkSession, root: str, run_date: date
) -> DataFrame:
    """Return the resulting tracked country list, with added countries flagged `is_new`."""
    warehouse = WorkingCopy(spark, root)
    track_new_countries(warehouse, warehouse.read(API_RESPONSES), run_date)
    previously_tracked = warehouse.origin.read(TRACKED_COUNTRY_LIST)
    existing_ids = previously_tracked.select("country_id", F.lit(False).alias("is_new"))
    return (
        warehouse.read(TRACKED_COUNTRY_LIST)
        .join(existing_ids, "country_id", "left")
        .fillna(True)
    )


def preview_reload_genre_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Return the changes that reloading the genre lookup would make."""
    warehouse = WorkingCopy(spark, root)
    return reload_genre_lookup(warehouse, warehouse.read(API_RESPONSES))
