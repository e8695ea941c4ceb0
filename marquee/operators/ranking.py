"""Deduplicate, rank and number rows without shuffling an entire group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.scratch import checkpointed

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def max_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, compared left to right.

    Partial aggregation means each task shuffles only one candidate row per key.
    """
    value_columns = [column for column in df.columns if column not in keys]
    max_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(max_row.alias("best")).select(*keys, "best.*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def top_ranked_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, max_rank: int, rank_column: str
) -> DataFrame:
    """Like `top_n_per_group` by descending `measure`, but ties share a rank and are all kept."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(measure)))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= max_rank)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The `order_by` ordering must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. One row count per
    partition is collected to compute the partition offsets.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = checkpointed(
        partitioned.withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _POSITION_BITS).cast("int")
    position = F.col(output_column).bitwiseAND(2**_POSITION_BITS - 1)

    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return numbered.withColumn(output_column, offset_array[partition_id] + position)
