"""Mitigate join skew that adaptive query execution (AQE) cannot handle on its own.

AQE splits a join partition with a large input, provided the plan allows it. It does not detect a
partition with a small input and a huge output, as when a movie's thousands of reviews are joined
to its thousands of snapshots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import checkpointed, staged

# Target row pairs per cell (a key's combination of left and right salts). A key is split until it
# meets this target or is spread over all tasks.
PAIRS_PER_CELL = 4096

# Target partition size for rows cached for repeated joins, with at least one partition per core.
ROWS_PER_TASK = 1_000_000


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate to be joined back to rows that may contain hot keys.

    Spark would otherwise reuse the aggregate's partitions for the join, and cannot split them.
    Hiding the partitioning costs one extra shuffle of the aggregate but lets AQE split hot keys.
    """
    return summary.coalesce(get_shuffle_partitions(summary.sparkSession))


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each hot key with the number of salt buckets to use on each side of the join."""
    combined = left.selectExpr(*keys, "1D AS left_rows", "0D AS right_rows").union(
        right.selectExpr(*keys, "0D", "1D")
    )
    counts = combined.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in combined.columns[-2:])
    )
    pair_count = F.expr("left_rows * right_rows")
    ratio = F.expr("left_rows / right_rows")
    max_cells = F.lit(4 * get_shuffle_partitions(left.sparkSession))
    num_cells = F.least(F.ceil(pair_count / PAIRS_PER_CELL), max_cells)
    # Giving each cell equally many rows from both sides minimizes replication.
    num_left_salts = F.least(F.ceil(F.sqrt(num_cells * ratio)), num_cells)
    return counts.filter(pair_count > PAIRS_PER_CELL).select(
        *keys,
        num_left_salts.alias("left_lanes"),
        F.floor(num_cells / num_left_salts).alias("right_lanes"),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Inner join two DataFrames on `keys`, salting hot keys to spread them over several tasks.

    Each side's rows for a hot key are salted and replicated once per salt of the other side, so
    each matching pair is joined exactly once. Salts come from the row hash, which keeps task
    retries deterministic. Both inputs are read twice.

    Args:
        materialize: Stores the hot keys so that Spark can broadcast them if they are small enough.
    """
    salt_counts = materialize(_compute_salt_counts(left, right, list(keys)))
    salted_keys = [*keys, "left_lane", "right_lane"]
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def num_salts(side: str) -> Column:
        return F.coalesce(f"{side}_lanes", F.lit(1)).cast("int")

    def salt_and_repartition(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = rows.join(salt_counts, list(keys), "left").select(
            *rows.columns,
            F.pmod(F.hash(*rows.columns), num_salts(side)).alias(f"{side}_lane"),
            F.explode(F.sequence(F.lit(0), num_salts(other_side) - 1)).alias(
                f"{other_side}_lane"
            ),
        )
        # An explicit partition count stops AQE from coalescing these small partitions.
        return salted.repartition(num_partitions, *salted_keys)

    joined = salt_and_repartition(left, "left", "right").join(
        salt_and_repartition(right, "right", "left"), salted_keys
    )
    return joined.drop("left_lane", "right_lane")


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner joins `rows` to a per-key aggregate within the `with` block.

    The rows are shuffled once and cached, so each join shuffles only the aggregate. AQE cannot
    split cached partitions, so hot keys are salted up front and their aggregates are replicated
    per salt. The rows are read three times, and again if an executor is lost.
    """
    row_count = rows.count()
    salted_keys = [key, "lane"]
    num_partitions = max(
        -(-row_count // ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    # Several salt buckets can hash to one partition, so keep each well below the partition size.
    required_salts = (
        F.ceil(F.count("*") / max(row_count // (8 * num_partitions), 1))
        .cast("int")
        .alias("lanes")
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    with staged(rows.groupBy(key).agg(required_salts).filter("lanes > 1")) as hot_keys:

        def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
            salted = df.join(hot_keys, key, "left").select(
                *df.columns, salt.alias("lane")
            )
            return salted.repartition(num_partitions, *salted_keys)

        def join(summary: DataFrame) -> DataFrame:
            replicated = salt_and_repartition(
                summary, F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            return cached.join(replicated.hint("merge"), salted_keys).drop("lane")

        cached = salt_and_repartition(
            rows, F.pmod(F.hash(*rows.columns), num_salts)
        ).sortWithinPartitions(salted_keys)
        try:
            # Spark only knows a cache's partitioning once it is materialized.
            cached.persist().count()
            yield join
        finally:
            cached.unpersist()
