"""Validate raw API responses before loading and quarantine invalid responses and entries."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.bookkeeping import QUARANTINED_RESPONSES, QUARANTINED_ENTRIES
from marquee.operators.entries import unfit_entries
from marquee.operators.responses import (
    PER_REQUEST,
    filter_invalid,
    decode,
    filter_valid,
    validate_and_deduplicate,
)
from marquee.schema import API_RESPONSES
from marquee.session import alongside
from marquee.sources.scratch import staged
from marquee.sources.service import TABLE_MAPPINGS, TableMapping
from marquee.sources.warehouse import Warehouse, WorkingCopy, job


@contextmanager
def verified_answers(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: Sequence[TableMapping] | None = None,
    *,
    per: Sequence[str] = PER_REQUEST,
    days: Collection[date] | None = None,
    drop_empty_entries: bool = False,
) -> Iterator[DataFrame]:
    """Yield decoded valid responses while concurrently quarantining invalid responses and entries.

    Bodies are parsed once, into a staging table that lasts for the `with` block.

    Args:
        feeds: The table mappings to be loaded. By default all are used, and responses from
            unknown endpoints are quarantined too.
        per: The deduplication key. The latest valid response is kept for each key.
        days: The fetch dates of the responses, if known, to limit the scan for rows that an
            earlier run has quarantined.
        drop_empty_entries: Don't quarantine entries that contain no values.
    """
    endpoints = feeds and list(dict.fromkeys(mapping.endpoint for mapping in feeds))
    with staged(validate_and_deduplicate(responses, endpoints, per)) as validated:
        valid_responses = filter_valid(validated)

        def quarantine_responses() -> None:
            warehouse.insert_new(QUARANTINED_RESPONSES, filter_invalid(validated), days)

        def quarantine_entries() -> None:
            rejected = unfit_entries(valid_responses, feeds or TABLE_MAPPINGS)
            if drop_empty_entries:
                rejected = rejected.filter(F.col("entry") != "{}")
            warehouse.insert_new(QUARANTINED_ENTRIES, rejected, days)

        with alongside(warehouse.spark, quarantine_responses, quarantine_entries):
            yield valid_responses


@job
def quarantine_bad_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Quarantine every invalid response with its body and rejection reason."""
    rejected = (
        filter_invalid(decode(responses))
        .select(*QUARANTINED_RESPONSES.columns)
        .distinct()
    )
    warehouse.insert_new(QUARANTINED_RESPONSES, rejected)


@job
def quarantine_unfit_entries(warehouse: Warehouse, responses: DataFrame) -> None:
    """Quarantine entries of the latest valid responses that fail key, length or type checks."""
    with staged(filter_valid(validate_and_deduplicate(responses))) as valid_responses:
        warehouse.insert_new(
            QUARANTINED_ENTRIES, unfit_entries(valid_responses, TABLE_MAPPINGS)
        )


def preview_quarantine_bad_responses(spark: SparkSession, root: str) -> DataFrame:
    """Return the responses that would be quarantined, with their rejection reasons."""
    warehouse = WorkingCopy(spark, root)
    quarantine_bad_responses(warehouse, warehouse.read(API_RESPONSES))
    return warehouse.read(QUARANTINED_RESPONSES).select(
        "response_id", "endpoint", "fetch_date", "reason"
    )


def preview_quarantine_unfit_entries(spark: SparkSession, root: str) -> DataFrame:
    """Return the entries that would be quarantined, with their rejection reasons."""
    warehouse = WorkingCopy(spark, root)
    quarantine_unfit_entries(warehouse, warehouse.read(API_RESPONSES))
    return warehouse.read(QUARANTINED_ENTRIES).select(
        *QUARANTINED_ENTRIES.key, "reason"
    )
