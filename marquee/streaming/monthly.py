"""Month-to-date movie counts, updated incrementally as snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marquee.bookkeeping import MONTH_TO_DATE
from marquee.functions.dates import year_month
from marquee.operators.listings import with_country_code
from marquee.schema import NOW_PLAYING, TRACKED_COUNTRY_LIST
from marquee.sources.warehouse import Warehouse, WorkingCopy, job
from marquee.streaming.runner import replay


@job
def stream_monthly_counts(
    warehouse: Warehouse, snapshots: DataFrame
) -> DataStreamWriter:
    """Count distinct movies per month and tracked country, and record the latest snapshot date.

    State is keyed by month, country and movie. Each key receives at most one row per day, so there
    are no hot keys. A micro-batch's cost is proportional to its size, and it writes only the
    changed rows. There is no watermark, so late snapshots are never dropped.
    """
    tracked_df = with_country_code(snapshots, warehouse.read(TRACKED_COUNTRY_LIST))
    monthly_df = tracked_df.withColumn(
        "month", F.date_trunc("month", "now_playing_date")
    )

    group_cols = ["month", "country_code"]
    # Only a movie's first occurrence increments the count, but any snapshot can advance `as_of`.
    first_seen_df = monthly_df.dropDuplicates([*group_cols, "movie_id"]).withColumn(
        "is_first", F.lit(True)
    )
    events_df = first_seen_df.unionByName(
        monthly_df.withColumn("is_first", F.lit(False))
    )
    counts_df = events_df.groupBy(*group_cols).agg(
        F.count_if("is_first").alias("number_of_movies"),
        F.max("now_playing_date").alias("as_of"),
    )
    key_cols = {"year_month": year_month("month"), "country": F.col("country_code")}

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.merge(MONTH_TO_DATE, batch_df)

    return (
        counts_df.withColumns(key_cols)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )


def replay_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored snapshots and return the month-to-date counts."""
    warehouse = WorkingCopy(spark, root)
    replay(stream_monthly_counts, warehouse, NOW_PLAYING)
    return warehouse.read_or_empty(MONTH_TO_DATE)
