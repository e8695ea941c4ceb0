"""Reports on production countries and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.columns import union_all
from marquee.operators.overlap import count_shared_movies
from marquee.operators.ranking import top_n_per_group
from marquee.reports.scope import (
    COUNTRY_MONTH,
    aggregate_monthly_listings,
    filter_to_stored_movies,
)
from marquee.schema import MOVIE, PRODUCTION_COMPANY
from marquee.sources.warehouse import Warehouse


def _read_companies_with_origin(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(PRODUCTION_COMPANY).filter(
        F.col("origin_country").isNotNull()
    )


def production_countries(
    spark: SparkSession, root: str, top: int | None = None
) -> DataFrame:
    """Rank countries by the number of stored movies they produced.

    A co-production counts once for each of its countries. If `top` is set, only countries with
    that rank or better are returned, including ties.
    """
    warehouse = Warehouse(spark, root)
    by_origin = filter_to_stored_movies(
        _read_companies_with_origin(warehouse), warehouse
    ).groupBy("origin_country")
    counts = by_origin.agg(F.count_distinct("movie_id").alias("movie_count"))
    # The unpartitioned window is safe: there is only one row per two-letter country code.
    count_desc = F.desc("movie_count")
    ranked = counts.withColumn(
        "country_rank", F.rank().over(Window.orderBy(count_desc))
    )
    if top is not None:
        ranked = ranked.filter(F.col("country_rank") <= top)
    return ranked.orderBy(count_desc, "origin_country")


def coproduction_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Count the stored movies co-produced by each pair of countries."""
    warehouse = Warehouse(spark, root)
    pairs = count_shared_movies(
        filter_to_stored_movies(_read_companies_with_origin(warehouse), warehouse),
        "origin_country",
    )
    return pairs.filter(F.col("country_a") != F.col("country_b"))


def domestic_share(spark: SparkSession, root: str) -> DataFrame:
    """Compute the domestic share of movies played per country and month, ignoring unknown origins."""
    warehouse = Warehouse(spark, root)
    # The set of two-letter codes stays small regardless of how many companies a movie has.
    origin_codes = F.collect_set("origin_country").alias("origins")
    origins = (
        _read_companies_with_origin(warehouse).groupBy("movie_id").agg(origin_codes)
    )
    listings = filter_to_stored_movies(aggregate_monthly_listings(warehouse), warehouse)
    counts = (
        listings.join(origins, "movie_id", "left")
        .groupBy(*COUNTRY_MONTH)
        .agg(
            F.count("*").alias("movie_count"),
            F.count_if(F.array_contains("origins", F.col("country_code"))).alias(
                "domestic"
            ),
            F.count_if(F.col("origins").isNull()).alias("unknown_origin"),
        )
    )
    known_origin_count = F.col("movie_count") - F.col("unknown_origin")
    return counts.withColumn(
        "domestic_share", F.try_divide("domestic", known_origin_count)
    )


def company_market_share(spark: SparkSession, root: str, places: int = 10) -> DataFrame:
    """Return the top companies by listing days per country and month, with their share of the total.

    A co-production counts fully for each of its companies, so shares can add up to more than 1.
    """
    warehouse = Warehouse(spark, root)
    # Add a row with a null company_id for every stored movie, so the null group holds the total.
    companies = filter_to_stored_movies(warehouse.read(PRODUCTION_COMPANY), warehouse)
    movie_companies = union_all(
        [
            companies.select("movie_id", "company_id"),
            warehouse.read(MOVIE).select("movie_id"),
        ]
    )
    listings = aggregate_monthly_listings(warehouse).join(movie_companies, "movie_id")
    listing_days = F.sum("listing_days").alias("listing_days")
    totals = listings.groupBy(*COUNTRY_MONTH, "company_id").agg(listing_days)

    # No company can exceed the total, so the total row always sorts first.
    order_by = [F.desc("listing_days"), F.asc_nulls_first("company_id")]
    top_companies = top_n_per_group(totals, COUNTRY_MONTH, order_by, places + 1)
    total_days = F.max("listing_days").over(Window.partitionBy(*COUNTRY_MONTH))
    shares = top_companies.withColumns(
        {"place": F.col("place") - 1, "share": F.col("listing_days") / total_days}
    )
    columns = [*COUNTRY_MONTH, "place", "company_id", "listing_days", "share"]
    return shares.filter(F.col("company_id").isNotNull()).select(*columns)
