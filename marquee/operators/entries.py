"""Flatten decoded responses into table rows.

Column expressions are built once per table mapping and cached, because each Column costs a JVM
call and a streaming query needs the same expressions for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import try_cast_text, empty_to_null, text_width
from marquee.operators.columns import first_match, union_all
from marquee.operators.ranking import max_by_key
from marquee.operators.responses import RECENCY
from marquee.schema import Field
from marquee.sources.service import TableMapping

_LINEAGE_COLUMNS = ("response_id", "fetched_at", "fetch_date", "country_code", "page")


def _entry_list(feed: TableMapping) -> Column:
    document = F.col(feed.endpoint.name)
    return document[feed.entries] if feed.entries else F.array(document)


def _extract_field_value(feed: TableMapping, field: Field, entry: Column) -> Column:
    """Extract a field from an entry, trimming padding and nulling empty strings where required."""
    if field.name == "movie_id" and field.name not in feed.renamed:
        return F.col("movie_id")
    value = entry[feed.renamed.get(field.name, field.name)]
    if field.padded:
        value = F.rtrim(value)
    if field.type == "date" or (field.type == "string" and feed.table.empty_is_null):
        value = empty_to_null(value)
    return value


@cache
def _row_columns(feed: TableMapping) -> tuple[Column, ...]:
    """Build the target table's columns and the `fault` column from the `entry` column.

    Numbers and booleans were typed when the body was parsed, so only dates need casting.
    """
    table, entry = feed.table, F.col("entry")
    raw = {field: _extract_field_value(feed, field, entry) for field in table.fields}
    dates = {
        field: try_cast_text(raw[field], "date")
        for field in table.fields
        if field.type == "date"
    }
    error = first_match(
        [
            *(
                (raw[f].isNull(), "null_key")
                for f in table.fields
                if f.name in table.key
            ),
            *(
                (text_width(raw[f]) > f.width, "too_wide")
                for f in table.fields
                if f.width
            ),
            *((raw[f].isNotNull() & dates[f].isNull(), "bad_date") for f in dates),
        ]
    )
    values = (value.alias(field.name) for field, value in (raw | dates).items())
    return (*values, error.alias("fault"))


@cache
def _has_duplicate_key(feed: TableMapping) -> Column:
    """Check whether a response's entry list contains a duplicate key."""
    key_field = feed.table.field(feed.table.key[-1])
    entries = _entry_list(feed)
    keys = F.transform(
        entries, lambda entry: _extract_field_value(feed, key_field, entry)
    )
    return F.size(F.array_distinct(keys)) < F.size(entries)


def explode_entries(
    responses: DataFrame, feed: TableMapping, *carried: str
) -> DataFrame:
    """Explode responses into one row per entry, with the target table's columns.

    Each row also has the lineage columns, its 1-based `entry_no` within the response, the decoded
    `entry` and the response's `carried` columns. `fault` is null for a valid row, and otherwise
    the first applicable error of `null_key`, `too_wide` and `bad_date`.
    """
    passthrough_columns = (*_LINEAGE_COLUMNS, *carried)
    entries = responses.filter(F.col("endpoint") == feed.endpoint.name).select(
        "*", F.posexplode(_entry_list(feed)).alias("position", "entry")
    )
    return entries.select(
        *passthrough_columns,
        F.expr("position + 1 AS entry_no"),
        "entry",
        *_row_columns(feed),
    )


def get_valid_rows(responses: DataFrame, feed: TableMapping) -> DataFrame:
    return explode_entries(responses, feed).filter("fault IS NULL").drop("fault")


def get_latest_rows(
    responses: DataFrame,
    feed: TableMapping,
    per: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate valid rows by the target table's key and the `per` columns.

    Keeps the row with the latest fetch date, breaking ties by lowest page, latest response and
    first entry. The result also includes the `carried` columns of that row's response.
    """
    order_by = (
        "fetch_date",
        -F.col("page").cast("bigint"),
        *RECENCY,
        -F.col("entry_no"),
    )
    candidates = get_valid_rows(responses, feed).drop("entry")
    latest = max_by_key(candidates, [*feed.table.key, *per], *order_by)
    return latest.select(*feed.table.columns, *per, *carried)


def unfit_entries(responses: DataFrame, feeds: Sequence[TableMapping]) -> DataFrame:
    """Return the entries that cannot be loaded, as JSON strings with a rejection `reason`.

    The reason is the row's `fault`, or `repeated_key` if an earlier valid entry in the same list
    has the same key.
    """
    candidates = union_all(_find_suspect_entries(responses, feed) for feed in feeds)
    key_window = Window.partitionBy("response_id", "target_table", "entry_key", "fault")
    is_duplicate = F.row_number().over(key_window.orderBy("entry_no")) > 1
    reason = F.coalesce("fault", F.when(is_duplicate, "repeated_key"))
    validated = candidates.withColumn("reason", reason).drop("entry_key", "fault")
    return validated.filter("reason IS NOT NULL")


def _find_suspect_entries(responses: DataFrame, feed: TableMapping) -> DataFrame:
    """Return the entries that are invalid or belong to a list with a duplicate key.

    Checking for duplicates within each response row keeps all other entries out of the shuffle.
    """
    extra_columns = {
        "has_repeats": _has_duplicate_key(feed),
        "requested_id": F.col("movie_id"),
    }
    entries = explode_entries(
        responses.withColumns(extra_columns), feed, *extra_columns
    )
    return entries.filter("has_repeats OR fault IS NOT NULL").selectExpr(
        "response_id",
        "fetch_date",
        "requested_id AS movie_id",
        "country_code",
        f"'{feed.table.name}' AS target_table",
        "entry_no",
        f"CAST({feed.table.key[-1]} AS string) AS entry_key",
        "to_json(entry) AS entry",
        "fault",
    )
