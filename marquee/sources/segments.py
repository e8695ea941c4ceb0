"""Directory layout for tables that have no partition column.

Spark can overwrite a directory, but not a single file, so rows are stored in *segments*:
directories roughly the size of one file, named `<bucket>-of-<number of buckets>-<series>`. The name
records the bucket count, so key lookups can prune most segments even after that count has changed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schema import Table

SEGMENT = "segment"

# Number of buckets for new rows of a bucketed table. Safe to change at any time.
NUM_BUCKETS_KEY = "spark.marquee.buckets"
DEFAULT_BUCKETS = 8

FILE_BYTES = 128 << 20


def _bucket_label(table: Table, count: int) -> Column:
    bucket_id = F.pmod(F.hash(*table.bucket_by), count) if table.bucket_by else F.lit(0)
    return F.concat(bucket_id.cast("string"), F.lit(f"-of-{count}"))


def _parse_segment(segment: str) -> tuple[str, int, str]:
    bucket_id, _, count, series = segment.split("-", 3)
    return f"{bucket_id}-of-{count}", int(count), series


def get_series(segment: str) -> str:
    return _parse_segment(segment)[2]


def assign_segments(df: DataFrame, table: Table, series: str) -> DataFrame:
    """Add the segment column, derived from each row's bucket and the given series."""
    num_buckets = df.sparkSession.conf.get(NUM_BUCKETS_KEY, str(DEFAULT_BUCKETS))
    bucket = _bucket_label(table, int(num_buckets) if table.bucket_by else 1)
    return df.withColumn(SEGMENT, F.concat(bucket, F.lit(f"-{series}")))


def find_segments_with_capacity(
    sizes: Mapping[str, int], new_bytes: int
) -> dict[str, str]:
    """Map each bucket to its smallest segment, if that can fit the bucket's share of new rows."""
    segment_by_bucket = {}
    for segment in sorted(sizes, key=sizes.get, reverse=True):
        bucket, count, _ = _parse_segment(segment)
        if sizes[segment] + new_bytes / count <= FILE_BYTES:
            segment_by_bucket[bucket] = segment
    return segment_by_bucket


def prune_segments(segments: Collection[str], df: DataFrame, table: Table) -> list[str]:
    """Return the segments that may contain any of the keys in `df`."""
    buckets = F.array(
        *(
            _bucket_label(table, count)
            for count in {_parse_segment(s)[1] for s in segments}
        )
    )
    matching_buckets = {
        name for (name,) in df.select(F.explode(buckets)).distinct().collect()
    }
    return [
        segment
        for segment in segments
        if _parse_segment(segment)[0] in matching_buckets
    ]
