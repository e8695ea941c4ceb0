"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of Unicode letters, marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Names of the columns returned by `row_key`.
ROW_KEY = ["id_key", "text_key"]

_NULL_ID_SENTINEL = 2**63 - 1
_UTF32_BOM = b"\x00\x00\xfe\xff"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_passthrough_aliases(columns: Sequence[str]) -> list[str]:
    """Return aliases for passthrough columns so that only `text` can collide with an output."""
    return [
        name if name.lower() == "text" else f"column_{i}"
        for i, name in enumerate(columns)
    ]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> list[Column]:
    """Return a non-null composite key that distinguishes documents with null or duplicate ids."""
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [id_key.alias("id_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def doc_id_from_key(id_key: str) -> Column:
    return F.nullif(F.col(id_key), F.lit(_NULL_ID_SENTINEL))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often lambdas in `body` use it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers in O(n log n)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(numbers: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(numbers), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), numbers, scan_step)

    return let(values.cast("array<int>"), scan)


def running_sum(values: Column) -> Column:
    return prefix_scan(values, lambda left, right: left + right)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substrings of a text at an array of (start, end) code point offsets.

    Slices a fixed-width encoding (UTF-32), because `substring` scans UTF-8 from the beginning.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )
