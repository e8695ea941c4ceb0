"""Data-quality checks for the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schema
from marquee.functions.text import text_width
from marquee.operators.columns import any_of, union_all
from marquee.operators.listings import find_missing_movie_ids
from marquee.operators.skew import prepare_for_skew_join
from marquee.schema import MOVIE, NOW_PLAYING, TRACKED_COUNTRY_LIST, Table
from marquee.sources.scratch import checkpointed
from marquee.sources.warehouse import Warehouse

# (child table, parent table) pairs. These foreign keys are not enforced, because snapshots
# and genres are loaded before the movie they reference.
FOREIGN_KEYS = (
    (NOW_PLAYING, MOVIE),
    (schema.GENRE, MOVIE),
    (schema.PRODUCTION_COMPANY, MOVIE),
    (schema.MOVIE_CAST, MOVIE),
    (schema.CREW, MOVIE),
    (schema.REVIEWS, MOVIE),
    (NOW_PLAYING, TRACKED_COUNTRY_LIST),
    (schema.GENRE, schema.GENRE_TYPE),
)


def missing_movies(spark: SparkSession, root: str) -> DataFrame:
    """Find movies that appear in a snapshot but have no stored details."""
    warehouse = Warehouse(spark, root)
    return find_missing_movie_ids(warehouse.read(NOW_PLAYING), warehouse.read(MOVIE))


def count_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row with the table's row count and the number of violations per constraint."""
    required_fields = (f for f in table.fields if f.required or f.name in table.key)
    has_null_required = any_of(F.col(f.name).isNull() for f in required_fields)
    is_too_wide = any_of(
        text_width(F.col(f.name)) > f.width for f in table.fields if f.width
    )
    key_counts_df = df.groupBy(*table.key).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - 1).alias("repeated_key"),
        F.count_if(has_null_required).alias("null_required"),
        F.count_if(is_too_wide).alias("too_wide"),
    )
    totals = (
        F.sum(name).alias(name)
        for name in key_counts_df.columns
        if name not in table.key
    )
    return key_counts_df.select(F.lit(table.name).alias("table_name"), *totals).fillna(
        0
    )


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count each table's rows with a duplicate key, a null required value or over-length text.

    Loads never write such rows, but Parquet does not stop imports or external writers doing so.
    """
    warehouse = Warehouse(spark, root)
    return union_all(
        count_constraint_violations(warehouse.read(t), t) for t in schema.CONTENT_TABLES
    )


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count the orphaned rows and distinct orphaned ids for each foreign key."""
    warehouse = Warehouse(spark, root)

    def count_orphans(child: Table, parent: Table) -> DataFrame:
        (join_key,) = parent.key
        child_counts_df = warehouse.read(child).groupBy(join_key).count()
        parent_keys_df = warehouse.read(parent).select(
            join_key, F.lit(True).alias("is_found")
        )
        is_orphan = F.col("is_found").isNull()
        return child_counts_df.join(parent_keys_df, join_key, "left").select(
            F.lit(child.name).alias("child_table"),
            F.lit(join_key).alias("column_name"),
            F.sum("count").alias("child_rows"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )

    return union_all(
        count_orphans(child, parent) for child, parent in FOREIGN_KEYS
    ).fillna(0)


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Find the date ranges in which a tracked country has no snapshot.

    Snapshots are expected from the country's tracking start date (or the warehouse's earliest
    snapshot date, if that is null) through the warehouse's latest snapshot date.
    """
    warehouse = Warehouse(spark, root)
    day = F.col("now_playing_date")
    loaded_days_df = checkpointed(
        warehouse.read(NOW_PLAYING).select("country_id", day).distinct()
    )
    bounds = loaded_days_df.agg(F.min(day), F.max(day)).first()
    first_day, last_day = (F.lit(bound).cast("date") for bound in bounds)

    expected_from = F.coalesce("initial_date_tracked", first_day)
    countries_df = warehouse.read(TRACKED_COUNTRY_LIST).withColumn(
        "expected_from", expected_from
    )
    # Each gap ends just before a loaded date. A sentinel at last_day + 1 closes trailing gaps.
    boundaries_df = union_all(
        [
            countries_df.join(loaded_days_df, "country_id").filter(
                day >= F.col("expected_from")
            ),
            countries_df.withColumn("now_playing_date", last_day + 1),
        ]
    )
    previous_day = F.lag(day).over(Window.partitionBy("country_id").orderBy(day))
    gaps_df = boundaries_df.select(
        "country_id",
        F.coalesce(previous_day + 1, "expected_from").alias("gap_start"),
        "country_code",
        (day - 1).alias("gap_end"),
    )
    return gaps_df.withColumn(
        "gap_days", F.datediff("gap_end", "gap_start") + 1
    ).filter("gap_days > 0")


def duplicate_movies(spark: SparkSession, root: str) -> DataFrame:
    """Find movies that share an IMDb id, reporting the lowest movie id as the one to keep."""
    movies_df = (
        Warehouse(spark, root).read(MOVIE).filter(~F.col("imdb_id").isin("", "None"))
    )
    groups_df = movies_df.groupBy("imdb_id").agg(
        F.min(F.struct("movie_id", "title")).alias("kept"),
        F.count("*").alias("group_size"),
    )
    return movies_df.join(
        prepare_for_skew_join(groups_df.filter("group_size > 1")), "imdb_id"
    ).select(
        "movie_id",
        "imdb_id",
        F.col("kept.movie_id").alias("keep_movie_id"),
        "group_size",
        F.col("title").eqNullSafe(F.col("kept.title")).alias("same_title"),
    )
