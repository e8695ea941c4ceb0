"""Helpers for building column expressions and query plans."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters use them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    re-parse a response body for every predicate. It cannot inline the output of a generator.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(computed)))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def first_match(cases: Iterable[tuple[Column, Column | str | None]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. `otherwise` can be chained."""
    (condition, value), *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, F.when(condition, value)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
