"""Parse and validate the staged records of delimited load files.

A record is *well formed* if its target table has a layout, its quoting is valid and its field
count matches that layout. Records of all layouts are validated in a single scan by one small
expression that looks up each field's rule in a constant table. Inlining every layout's rules
instead would generate a method too large for the JVM to compile.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.records import split_record
from marquee.functions.text import CONVERTIBLE_TYPES, try_cast_text, text_width
from marquee.operators.columns import first_match, with_pushdown_barrier
from marquee.schema import STAGED_RECORDS
from marquee.sources.layouts import LAYOUTS, LISTING_FILE, Layout

MALFORMED = "malformed"

_RULE_SCHEMA = """name string, type string, width int, padded boolean, is_key boolean,
    empty_is_null boolean, null_token string"""


@cache
def _rules() -> Column:
    """Return a record's field rules by position. Spark constant-folds the lookup table."""
    layout_rules = [
        [
            asdict(field)
            | {
                "is_key": field.name in layout.table.key,
                "empty_is_null": layout.table.empty_is_null or field.type != "string",
                "null_token": layout.null_token,
            }
            for field in layout.table.fields
        ]
        for layout in LAYOUTS
    ]
    return F.from_json(
        F.lit(json.dumps(layout_rules)), f"array<array<struct<{_RULE_SCHEMA}>>>"
    )[F.col("layout")]


def _clean_field(text: Column, rule: Column) -> Column:
    """Trim a field's padding, returning null if the text represents null under its rule."""
    value = F.when(rule["padded"], F.rtrim(text)).otherwise(text)
    is_null = text.eqNullSafe(rule["null_token"]) | (
        rule["empty_is_null"] & (value == "")
    )
    return F.when(~is_null, value)


def fails_to_convert(value: Column, rule: Column) -> Column:
    cases = (
        (rule["type"] == t, try_cast_text(value, t).isNull()) for t in CONVERTIBLE_TYPES
    )
    return value.isNotNull() & first_match(cases)


def is_too_wide(value: Column, rule: Column) -> Column:
    return rule["width"].isNotNull() & (text_width(value) > rule["width"])


def is_null_key(value: Column, rule: Column) -> Column:
    return rule["is_key"] & value.isNull()


@cache
def _build_split_columns() -> dict[str, Column]:
    target_table = F.col("target_table")
    layout_index = first_match(
        (target_table == layout.table.name, F.lit(i))
        for i, layout in enumerate(LAYOUTS)
    )
    raw_fields = first_match(
        (
            target_table.isin(
                [
                    layout.table.name
                    for layout in LAYOUTS
                    if layout.separator == separator
                ]
            ),
            split_record(F.col("record_text"), separator),
        )
        for separator in sorted({layout.separator for layout in LAYOUTS})
    )
    return {"layout": layout_index, "texts": raw_fields}


def split_records(records: DataFrame) -> DataFrame:
    """Add `layout` (an index into LAYOUTS) and `texts` (the raw fields, or null if malformed)."""
    split = with_pushdown_barrier(records, **_build_split_columns())
    return split.withColumn(
        "texts", F.when(F.size("texts") == F.size(_rules()), F.col("texts"))
    )


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode well-formed records into one row per field, with its `rule` and `value`."""
    fields = split_records(records).select(
        "*", F.posexplode("texts").alias("position", "text")
    )
    with_rules = with_pushdown_barrier(fields, rule=_rules()[F.col("position")])
    return with_pushdown_barrier(
        with_rules, value=_clean_field(F.col("text"), F.col("rule"))
    )


@cache
def record_key() -> Column:
    """Return a split record's key, or null if any part of it is null or fails to cast.

    The key consists of the leading fields: the movie ID and an optional second field as a string.
    """
    movie_id = try_cast_text(F.col("texts")[0], "bigint")
    text, rule = F.col("texts")[1], _rules()[1]
    numeric_key = try_cast_text(text, "bigint").cast("string")
    second_key = F.when(rule["type"] == "string", _clean_field(text, rule)).otherwise(
        numeric_key
    )
    key = F.struct(
        movie_id.alias("movie_id"),
        F.when(rule["is_key"], second_key).alias("second_key"),
    )
    return F.when(
        movie_id.isNotNull() & (~rule["is_key"] | second_key.isNotNull()), key
    )


@cache
def _clean_record_fields() -> Column:
    return F.zip_with("texts", _rules(), _clean_field)


@cache
def _first_record_error() -> Column:
    def validate_field(value: Column, rule: Column) -> Column:
        return (
            F.when(is_null_key(value, rule), "null_key")
            .when(
                rule["type"] == "string", F.when(is_too_wide(value, rule), "too_wide")
            )
            .when(fails_to_convert(value, rule), F.concat(F.lit("bad_"), rule["type"]))
        )

    first_error = F.get(
        F.array_compact(F.zip_with("fields", _rules(), validate_field)), 0
    )
    return F.when(F.col("fields").isNull(), MALFORMED).otherwise(first_error)


def validate_records(records: DataFrame) -> DataFrame:
    """Add each record's `layout`, cleaned `fields`, `key` and `fault` (its first error, if any)."""
    cleaned = with_pushdown_barrier(
        split_records(records), fields=_clean_record_fields()
    )
    return cleaned.withColumns(
        {"key": record_key(), "fault": _first_record_error()}
    ).drop("texts")


def flag_missing_country(validated: DataFrame) -> DataFrame:
    """Mark listing records without a country as invalid, since they cannot become snapshots."""
    is_missing_country = (F.col("target_table") == LISTING_FILE.table.name) & F.col(
        "country_id"
    ).isNull()
    return validated.withColumn(
        "fault", F.coalesce("fault", F.when(is_missing_country, "null_key"))
    )


def with_typed_columns(validated: DataFrame, layout: Layout) -> DataFrame:
    """Add the target table's typed columns to validated records of the given layout."""

    def cast_field(position: int, sql_type: str) -> Column:
        value = F.col("fields")[position]
        return value if sql_type == "string" else try_cast_text(value, sql_type)

    fields = enumerate(layout.table.fields)
    return validated.withColumns(
        {field.name: cast_field(i, field.type) for i, field in fields}
    )


def parse_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Parse the records of one layout into its table's columns, plus `fault`."""
    validated = validate_records(
        records.filter(F.col("target_table") == layout.table.name)
    )
    typed = with_typed_columns(validated, layout)
    return typed.select(*STAGED_RECORDS.columns, *layout.table.columns, "fault")


def file_verdicts(validated: DataFrame) -> DataFrame:
    """Count the validation errors in each file, using its records' `key` and `fault`.

    A file is `accepted` only if it has no malformed records, invalid values or duplicate keys.
    """
    file_key = ("file_id", "target_table")
    error = F.col("fault")
    valid_key = F.when(error.isNull(), F.col("key")).alias("key")
    group_counts = validated.groupBy(*file_key, error, valid_key).count()

    def sum_if(condition: Column, record_count: Column) -> Column:
        return F.sum(F.when(condition, record_count).otherwise(0))

    count = F.col("count")
    summary = group_counts.groupBy(*file_key).agg(
        F.sum(count).alias("records"),
        sum_if(error == MALFORMED, count).alias("malformed"),
        sum_if(error != MALFORMED, count).alias("unfit"),
        sum_if(error.isNull(), count - 1).alias("repeated"),
    )
    return summary.withColumn("accepted", F.expr("malformed + unfit + repeated = 0"))
