"""String length and strict casting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for each type. A plain cast is too lenient: it trims whitespace and accepts
# "2019" as a date, "yes" as a boolean and "NaN" as a double.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
CONVERTIBLE_TYPES = tuple(_TYPE_PATTERNS)


def try_cast_text(text: Column, sql_type: str) -> Column:
    """Cast text to `sql_type`, or return null if malformed, out of range or an invalid date."""
    value = text.try_cast(sql_type)
    is_valid = text.rlike(rf"\A{_TYPE_PATTERNS[sql_type]}\z")
    if sql_type == "double":
        is_valid &= ~is_infinite(value)
    return F.when(is_valid, value)


def is_infinite(number: Column) -> Column:
    return F.abs(number) == float("inf")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def text_width(text: Column) -> Column:
    """Return the length used in column width checks: code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))
