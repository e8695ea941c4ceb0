"""Assemble the lines of delimited files into records without reading a whole file in one task.

A record is the shortest sequence of lines, starting at the first unconsumed one, with valid
quoting. If there is none, as with a stray or unclosed quote, that line alone is a `broken` record.

Most lines would leave an open quoted field open. The rest are *boundary* lines, flagged by `turns`
and numbered by `turn`. A line that opens a quoted field is always a boundary, so a multiline record
spans two consecutive boundaries, where the first opens a field and the second closes it. Such pairs
can overlap in chains, in which case every other pair is used. This requires only running sums and
maxima, which are computed block by block.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.records import ends_inside_quotes, is_soundly_quoted
from marquee.operators.columns import first_match
from marquee.sources.scratch import checkpointed

SEPARATORS = ",|~"

_BLOCK_KEY = ["file", "block"]


def _with_running_aggregate(
    lines: DataFrame,
    column: str,
    aggregate: Callable[[Column], Column],
    combine: Callable,
) -> DataFrame:
    """Replace a non-negative numeric column with its running aggregate within each file."""
    block_aggregates = lines.groupBy(_BLOCK_KEY).agg(
        aggregate(F.col(column)).alias("carried")
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.coalesce(aggregate(F.col("carried")).over(preceding_blocks), F.lit(0))
    within_block = aggregate(F.col(column)).over(
        Window.partitionBy(_BLOCK_KEY).orderBy("line")
    )
    joined = lines.join(block_aggregates.withColumn("carried", carry), _BLOCK_KEY)
    return joined.withColumn(column, combine(F.col("carried"), within_block)).drop(
        "carried"
    )


def _strip_trailing_cr(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def _classify_lines(lines: DataFrame) -> DataFrame:
    def apply_check(check: Callable[[Column, str], Column], text: Column) -> Column:
        return first_match(
            (F.col("separator") == sep, check(text, sep)) for sep in SEPARATORS
        )

    line_text = F.col("text")
    continuation_text = F.concat(F.lit('"'), "text")
    return lines.select(
        *_BLOCK_KEY,
        "line",
        "text",
        apply_check(is_soundly_quoted, _strip_trailing_cr(line_text)).alias("is_whole"),
        apply_check(ends_inside_quotes, line_text).alias("opens"),
        apply_check(is_soundly_quoted, _strip_trailing_cr(continuation_text)).alias(
            "closes"
        ),
        (~apply_check(ends_inside_quotes, continuation_text)).alias("turns"),
    )


def _find_multiline_record_ends(boundary_lines: DataFrame) -> DataFrame:
    """Return the `file` and `turn` of each line that ends a multiline record."""
    openers = boundary_lines.filter("opens").selectExpr(
        "file", "turn + 1 AS turn", "true AS after_opener"
    )
    closes_previous = F.col("closes") & F.col("after_opener")
    marked = boundary_lines.join(openers, ["file", "turn"], "left").withColumn(
        "chain_start", F.when(closes_previous, 0).otherwise(F.col("turn"))
    )
    chained = _with_running_aggregate(marked, "chain_start", F.max, F.greatest)
    return chained.filter("(turn - chain_start) % 2 = 1").select("file", "turn")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assign every line to exactly one record, stripping each record's trailing CR.

    Args:
        lines: One row per line, with its `file`, its `text` without the LF, the file's
            `separator`, and the `block` and `line` that order it within the file. Each block must
            be small enough to sort in one task.

    Returns:
        Columns `file`, `record_no` (1-based), `first_line`, `line_count`, `record_text`, `broken`.
    """
    classified = checkpointed(_classify_lines(lines)).withColumn(
        "turn", F.col("turns").cast("long")
    )
    numbered = checkpointed(_with_running_aggregate(classified, "turn", F.sum, add))
    span_bounds_expr = "stack(2, turn - 1, false, turn, true) AS (turn, is_last)"
    spans = _find_multiline_record_ends(
        numbered.filter("turns").drop("text")
    ).selectExpr("file", span_bounds_expr)
    # All lines of a file without quotes share one `turn`, so add `block` to the join key to avoid skew.
    block_spans = (
        numbered.select(*_BLOCK_KEY, "turn").distinct().join(spans, ["file", "turn"])
    )
    with_spans = numbered.join(block_spans, [*_BLOCK_KEY, "turn"], "left").withColumn(
        "span",
        F.when(~F.col("is_last"), F.col("turn")).when(
            F.col("turns"), F.expr("turn - 1")
        ),
    )
    in_span = F.col("is_last").isNotNull() & F.col("span").isNotNull()
    single_line = with_spans.filter(~in_span).selectExpr(
        *_BLOCK_KEY, "line", "1L AS line_count", "text", "NOT is_whole AS broken"
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("block", "line", "text"))
    ).alias("own")
    multiline = (
        with_spans.filter(in_span)
        .groupBy("file", "span")
        .agg(sorted_lines)
        .selectExpr(
            "file",
            "own[0].block",
            "own[0].line",
            "size(own)",
            r"array_join(own.text, '\n')",
            "false",
        )
    )
    records = checkpointed(single_line.union(multiline)).withColumn(
        "record_no", F.lit(1)
    )
    return _with_running_aggregate(records, "record_no", F.sum, add).select(
        "file",
        "record_no",
        F.col("line").alias("first_line"),
        "line_count",
        _strip_trailing_cr(F.col("text")).alias("record_text"),
        "broken",
    )
