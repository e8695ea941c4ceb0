"""Jobs that load the details and credits of missing movies, one table at a time.

A movie is *missing* if it appears in a snapshot but not in the movie table. These jobs use each
missing movie's latest valid response across all fetch dates, and never update existing rows. Run
`load_missing_movies` last: an inserted movie is no longer missing, so the other three jobs skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.entries import get_latest_rows
from marquee.operators.listings import find_missing_movie_ids
from marquee.operators.responses import PER_MOVIE
from marquee.plans.quarantine import verified_answers
from marquee.schema import (
    API_RESPONSES,
    CREW,
    MOVIE,
    MOVIE_CAST,
    NOW_PLAYING,
    PRODUCTION_COMPANY,
)
from marquee.sources.service import (
    CAST_MAPPING,
    COMPANY_MAPPING,
    CREW_MAPPING,
    MOVIE_MAPPING,
    TableMapping,
)
from marquee.sources.warehouse import Warehouse, WorkingCopy, job


def _insert_for_missing_movies(
    warehouse: Warehouse, valid_responses: DataFrame, mapping: TableMapping
) -> None:
    missing_ids = find_missing_movie_ids(
        warehouse.read(NOW_PLAYING), warehouse.read(MOVIE)
    )
    missing_movie_responses = valid_responses.join(missing_ids, "movie_id", "left_semi")
    warehouse.insert_new(
        mapping.table, get_latest_rows(missing_movie_responses, mapping)
    )


@job
def load_production_companies(warehouse: Warehouse, responses: DataFrame) -> None:
    """Insert production companies from the details responses of missing movies."""
    with verified_answers(
        warehouse, responses, [COMPANY_MAPPING], per=PER_MOVIE, drop_empty_entries=True
    ) as valid_responses:
        _insert_for_missing_movies(warehouse, valid_responses, COMPANY_MAPPING)


@job
def load_cast(warehouse: Warehouse, responses: DataFrame) -> None:
    """Insert cast rows from the credits responses of missing movies."""
    with verified_answers(
        warehouse, responses, [CAST_MAPPING], per=PER_MOVIE
    ) as valid_responses:
        _insert_for_missing_movies(warehouse, valid_responses, CAST_MAPPING)


@job
def load_crew(warehouse: Warehouse, responses: DataFrame) -> None:
    """Insert crew rows from the credits responses of missing movies."""
    with verified_answers(
        warehouse, responses, [CREW_MAPPING], per=PER_MOVIE
    ) as valid_responses:
        _insert_for_missing_movies(warehouse, valid_responses, CREW_MAPPING)


@job
def load_missing_movies(warehouse: Warehouse, responses: DataFrame) -> None:
    """Insert the missing movies whose details pass validation. The others remain missing."""
    with verified_answers(
        warehouse, responses, [MOVIE_MAPPING], per=PER_MOVIE
    ) as valid_responses:
        _insert_for_missing_movies(warehouse, valid_responses, MOVIE_MAPPING)


def preview_load_production_companies(spark: SparkSession, root: str) -> DataFrame:
    """Return the company table as it would be after loading the missing movies' companies."""
    with WorkingCopy(spark, root).copying_ahead(PRODUCTION_COMPANY) as warehouse:
        load_production_companies(warehouse, warehouse.read(API_RESPONSES))
    return warehouse.read(PRODUCTION_COMPANY)


def preview_load_cast(spark: SparkSession, root: str) -> DataFrame:
    """Return the cast table as it would be after loading the missing movies' cast."""
    with WorkingCopy(spark, root).copying_ahead(MOVIE_CAST) as warehouse:
        load_cast(warehouse, warehouse.read(API_RESPONSES))
    return warehouse.read(MOVIE_CAST)


def preview_load_crew(spark: SparkSession, root: str) -> DataFrame:
    """Return the crew table as it would be after loading the missing movies' crew."""
    with WorkingCopy(spark, root).copying_ahead(CREW) as warehouse:
        load_crew(warehouse, warehouse.read(API_RESPONSES))
    return warehouse.read(CREW)


def preview_load_missing_movies(spark: SparkSession, root: str) -> DataFrame:
    """Return the movie table as it would be after loading the missing movies."""
    with WorkingCopy(spark, root).copying_ahead(MOVIE) as warehouse:
        load_missing_movies(warehouse, warehouse.read(API_RESPONSES))
    return warehouse.read(MOVIE)
