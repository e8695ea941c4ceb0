"""Read and write the landing zone, where a fetcher stores API responses as JSON Lines.

Files are partitioned as `endpoint=<name>/fetch_date=<day>/`, so a filter on either column
benefits from partition pruning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import API_RESPONSES

# Spark's default timestamp format would drop the microseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}
_PARTITION_COLUMNS = ["endpoint", "fetch_date"]


def write_landing_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to the landing zone. Duplicates are harmless, as they are counted once."""
    rebalanced = responses.select(*API_RESPONSES.columns).hint(
        "rebalance", *_PARTITION_COLUMNS
    )
    rebalanced.write.options(**_JSON_OPTIONS).partitionBy(*_PARTITION_COLUMNS).json(
        landing_dir, mode="append"
    )


def read_landing_responses(
    spark: SparkSession, landing_dir: str, day: date | None = None
) -> DataFrame:
    """The responses in a landing folder. A line that is not a response fails the read.

    With a `day`, the files of other days are not even listed, and it is an error if nothing at
    all has landed for it.
    """
    path = landing_dir if day is None else f"{landing_dir}/endpoint=*/fetch_date={day}"
    reader = spark.read.schema(API_RESPONSES.ddl).options(
        basePath=landing_dir, **_JSON_OPTIONS
    )
    return _to_responses(reader.json(path, mode="FAILFAST"))


def stream_landing_responses(
    spark: SparkSession, landing_dir: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Stream responses from the landing zone, picking up new files as they arrive."""
    reader = spark.readStream.schema(
        API_RESPONSES.ddl_ending_in(*_PARTITION_COLUMNS)
    ).options(**_JSON_OPTIONS)
    reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return _to_responses(reader.json(landing_dir, mode="FAILFAST"))


def _to_responses(df: DataFrame) -> DataFrame:
    # Spark reads an empty partition value as null, but `endpoint` is never null.
    normalized = df.withColumn("endpoint", F.coalesce("endpoint", F.lit("")))
    return normalized.select(*API_RESPONSES.columns)
