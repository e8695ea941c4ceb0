"""Parsing and formatting of delimited file records.

Only one dialect is supported. Fields containing the separator, a double quote, CR or LF are
double-quoted, with embedded quotes doubled. Backslashes and surrounding spaces are literal.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import Field

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^{re.escape(separator)}"\r\n]*+)'


def is_soundly_quoted(text: Column, separator: str) -> Column:
    """Check whether the text consists of one or more complete, well-formed fields."""
    field_pattern = _field_pattern(separator)
    return text.rlike(
        rf"\A{field_pattern}(?:{re.escape(separator)}{field_pattern})*+\z"
    )


def ends_inside_quotes(text: Column, separator: str) -> Column:
    """Check whether the text is well-formed except for an unclosed quote in its last field."""
    return text.rlike(
        rf'\A(?:{_field_pattern(separator)}{re.escape(separator)})*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def split_record(
    record: Column, separator: str, null_token: str | None = None
) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed.

    An unquoted `null_token` is parsed as a null field.
    """

    def parse_field(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(
            ~field.eqNullSafe(null_token), field
        )

    sep_pattern = re.escape(separator)
    terminated = F.concat(record, F.lit(separator))
    fields = F.regexp_extract_all(
        terminated, F.lit(f"({_field_pattern(separator)}){sep_pattern}"), 1
    )
    unquoted = F.when(
        is_soundly_quoted(record, separator), F.transform(fields, parse_field)
    )
    if null_token is not None:
        return unquoted
    is_plain = ~(record.contains('"') | record.contains("\r") | record.contains("\n"))
    return F.when(is_plain, F.split(record, sep_pattern)).otherwise(unquoted)


def format_record(fields: Sequence[Field], separator: str, null_token: str) -> Column:
    """Format a row as a delimited record with minimal quoting and no line terminator.

    Nulls are written as an unquoted `null_token`, so strings equal to the token are quoted.
    """

    def format_field(field: Field) -> Column:
        value = F.col(field.name)
        if field.type == "boolean":
            return F.initcap(value.cast("string"))
        if field.type != "string":
            return value.cast("string")
        needs_quoting = value.rlike(rf'[{re.escape(separator)}"\r\n]') | (
            value == null_token
        )
        quote = F.lit('"')
        quoted = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
        return F.when(needs_quoting, quoted).otherwise(value)

    return F.concat_ws(
        separator, *(F.coalesce(format_field(f), F.lit(null_token)) for f in fields)
    )
