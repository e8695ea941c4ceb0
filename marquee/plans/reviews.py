"""Refresh the reviews of stored movies.

New reviews are inserted and edited ones updated. Stored reviews that are absent from the responses
are kept, since a missing page does not prove that they were deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.reviews import detect_review_changes, extract_review_changes
from marquee.plans.quarantine import verified_answers
from marquee.schema import API_RESPONSES, MOVIE, REVIEWS
from marquee.sources.service import REVIEW_MAPPING
from marquee.sources.warehouse import Warehouse, WorkingCopy, job


def upsert_reviews(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Upsert the staged reviews that are new or edited."""
    warehouse.merge(REVIEWS, detect_review_changes(incoming, warehouse.read(REVIEWS)))


@job
def refresh_reviews(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert reviews from the API responses for all stored movies."""
    movie_ids = warehouse.read(MOVIE).select("movie_id")
    with verified_answers(warehouse, responses, [REVIEW_MAPPING]) as valid_responses:
        warehouse.merge(
            REVIEWS,
            extract_review_changes(valid_responses, warehouse.read(REVIEWS), movie_ids),
        )


def preview_refresh_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Return the review table as it would be after a refresh."""
    with WorkingCopy(spark, root).copying_ahead(REVIEWS) as warehouse:
        refresh_reviews(warehouse, warehouse.read(API_RESPONSES))
    return warehouse.read(REVIEWS)
