"""Strict JSON parsing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# A random field name, so that input data cannot collide with it or spoof it.
_SENTINEL = f"mark_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse a single JSON object into a struct with the fields declared in `fields_ddl`.

    Returns null unless the text is exactly one object in which every declared field is
    absent, null or of its declared type. String fields accept any value as JSON text.
    Undeclared fields are ignored.
    """
    # from_json stops after the first value and ignores trailing content. To detect this, wrap
    # the text in an array and append a sentinel, which is parsed as the second element only
    # if the text was exactly one value.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = (
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL} boolean>>, error string"
    )

    def unwrap_object(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        is_complete = parsed["error"].isNull() & F.get(elements, 1)[_SENTINEL]
        return F.when(is_complete, F.get(elements, 0).dropFields(_SENTINEL))

    # Bind the result to a lambda variable so that from_json is evaluated only once.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_object
    )[0]


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object."""
    return parse_object(text, "anything string").isNotNull()
