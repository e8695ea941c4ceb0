"""Detect new and edited reviews in landed responses. The API only returns full lists, not deltas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.entries import get_latest_rows
from marquee.schema import REVIEWS
from marquee.sources.service import REVIEW_MAPPING, REVIEW_PAGES

_CONTENT_COLUMNS = [column for column in REVIEWS.columns if column not in REVIEWS.key]


def filter_with_results(responses: DataFrame) -> DataFrame:
    """Keep review responses with `total_results > 0`. Entries under a zero total are not trusted."""
    return responses.filter(F.col(REVIEW_PAGES.name)["total_results"] > 0)


def detect_review_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming reviews that are new or edited. Most are unchanged and need no write.

    `change` is `new` or `edited`, and `changed_columns` lists the columns that differ in an edit.
    """

    def comparison_value(column: str) -> Column:
        # Compare review text by hash so that the stored text is never shuffled.
        return (
            F.unhex(F.sha2(column, 256)) if column == "review_text" else F.col(column)
        )

    old = F.col("old")
    content = F.struct(*(comparison_value(c).alias(c) for c in _CONTENT_COLUMNS))
    stored_versions = stored.select(*REVIEWS.key, content.alias("old"))
    joined = incoming.join(stored_versions, list(REVIEWS.key), "left")
    changed_columns = F.concat_ws(
        ",",
        *(F.when(~comparison_value(c).eqNullSafe(old[c]), c) for c in _CONTENT_COLUMNS),
    )
    return joined.filter(old.isNull() | (changed_columns != "")).select(
        *incoming.columns,
        F.when(old.isNull(), "new").otherwise("edited").alias("change"),
        F.when(old.isNotNull(), changed_columns).alias("changed_columns"),
    )


def extract_review_changes(
    responses: DataFrame, stored: DataFrame, movie_ids: DataFrame
) -> DataFrame:
    """Extract the new and edited reviews for the given movies, each with its `fetch_date`.

    `movie_ids` is joined last, when few rows remain, to avoid another shuffle of all review text.
    """
    incoming = get_latest_rows(
        filter_with_results(responses), REVIEW_MAPPING, carried=["fetch_date"]
    )
    return detect_review_changes(incoming, stored).join(movie_ids, "movie_id")
