"""Audits of landed API responses: schema drift, completeness and differences from stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json import is_json_object, parse_object
from marquee.functions.text import empty_to_null
from marquee.operators.responses import (
    PER_MOVIE,
    PER_REQUEST,
    RECENCY,
    decode_latest_responses,
    decode,
    get_latest_responses,
)
from marquee.operators.reviews import extract_review_changes
from marquee.schema import API_RESPONSES, MOVIE, REVIEWS
from marquee.sources.scratch import checkpointed
from marquee.sources.service import DETAILS, LISTINGS, REVIEW_PAGES
from marquee.sources.warehouse import Warehouse

_MUTABLE_DETAIL_FIELDS = (
    "title",
    "overview",
    "budget",
    "homepage",
    "imdb_id",
    "status",
    "tagline",
)


def response_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Count the responses containing each top-level JSON field, per endpoint and fetch date.

    Error bodies are included. This surfaces added or removed fields before they break a load.
    """
    body = F.col("body")
    group_cols = ["endpoint", "fetch_date"]
    json_keys = F.when(is_json_object(body), F.array_distinct(F.json_object_keys(body)))
    responses_df = Warehouse(spark, root).read(API_RESPONSES)
    key_sets = responses_df.groupBy(*group_cols, json_keys.alias("members"))
    key_sets = checkpointed(
        key_sets.agg(F.count_distinct("response_id").alias("count"))
    )
    objects_df = key_sets.filter(F.col("members").isNotNull())

    totals_df = objects_df.groupBy(*group_cols).agg(F.sum("count").alias("responses"))
    by_field = objects_df.withColumn("member", F.explode("members")).groupBy(
        *group_cols, "member"
    )
    return by_field.agg(F.sum("count").alias("with_member")).join(totals_df, group_cols)


def find_incomplete_lists(spark: SparkSession, root: str) -> DataFrame:
    """Find paginated listings and review lists with fewer landed entries than the API reports."""
    movie_ids = F.col(LISTINGS.name)["results"]["id"].cast("array<string>")
    review_ids = F.col(REVIEW_PAGES.name)["results"]["id"]
    ids = F.coalesce(
        movie_ids, F.transform(review_ids, lambda x: empty_to_null(F.rtrim(x)))
    )
    # A listing's validity does not depend on total_results, so parse that field separately.
    listing_total = parse_object(F.col("body"), "total_results bigint")["total_results"]
    reported_total = F.coalesce(
        F.col(REVIEW_PAGES.name)["total_results"], listing_total
    )

    decoded_df = decode(
        Warehouse(spark, root).read(API_RESPONSES), [LISTINGS, REVIEW_PAGES]
    )
    valid_df = decoded_df.filter(F.col("reason").isNull())
    page_cols = (
        *PER_REQUEST,
        *RECENCY,
        ids.alias("ids"),
        reported_total.alias("claimed"),
    )
    pages_df = get_latest_responses(valid_df.select(*page_cols))
    list_key = [column for column in PER_REQUEST if column != "page"]
    lists_df = (
        pages_df.select("*", F.posexplode_outer("ids"))
        .groupBy(list_key)
        .agg(
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("pages"),
            F.max("claimed").alias("claimed"),
            F.count_distinct("col").alias("landed"),
        )
    )
    return lists_df.withColumn("shortfall", F.expr("claimed - landed")).filter(
        "claimed > landed"
    )


def review_change_log(spark: SparkSession, root: str) -> DataFrame:
    """List the landed reviews that a refresh would insert or update, with the changed columns."""
    warehouse = Warehouse(spark, root)
    responses_df = decode_latest_responses(warehouse.read(API_RESPONSES), REVIEW_PAGES)
    movie_ids_df = warehouse.read(MOVIE).select("movie_id")
    changes_df = extract_review_changes(
        responses_df, warehouse.read(REVIEWS), movie_ids_df
    )
    return changes_df.select(*REVIEWS.key, "change", "changed_columns")


def stale_movie_details(spark: SparkSession, root: str) -> DataFrame:
    """List stored movie values, which are never refreshed, that differ from the latest response."""
    warehouse = Warehouse(spark, root)
    details_df = decode_latest_responses(
        warehouse.read(API_RESPONSES), DETAILS, PER_MOVIE
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("stored_value"),
            F.col(DETAILS.name)[name].cast("string").alias("landed_value"),
        )
        for name in _MUTABLE_DETAIL_FIELDS
    )
    movies_df = warehouse.read(MOVIE).join(details_df, "movie_id")
    values_df = movies_df.select("movie_id", F.inline(F.array(*comparisons)))
    return values_df.filter(~F.col("stored_value").eqNullSafe(F.col("landed_value")))
