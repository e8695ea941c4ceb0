"""Helpers for processing Arrow batches with NumPy in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marquee.llm.expressions import named, text_or_empty

# Process text in chunks of this size to keep each task's temporary arrays small.
MAX_BATCH_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pieces(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) ranges of segments that total at most `max_size` elements.

    A segment larger than `max_size` gets its own range.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of `data`."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the given text column holds about `max_bytes` bytes in each."""
    for batch in batches:
        for start, end in pieces(flatten_bytes(batch[column])[1], max_bytes):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group spans batches, and yield each batch with its group offsets.

    The rows must already be sorted by `keys`, which must be integer columns.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        key_values = np.stack([batch[key].to_numpy() for key in keys])
        return np.flatnonzero(
            np.r_[True, (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)]
        )

    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = find_group_starts(batch)
        pending = [batch.slice(starts[-1])]
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def map_texts(
    documents: DataFrame,
    mapper_factory: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    schema: str,
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document: `passthrough_columns`, then columns computed from `text`.

    Args:
        mapper_factory: Called once per task. Returns the function that maps an array of texts to
            the computed columns. Null texts are passed to it as empty strings.
        schema: DDL schema of the computed columns. They replace passthrough columns of the same
            name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_columns = [
        name
        for name in passthrough_columns
        if name.lower() not in computed_schema.names
    ]
    input_df = documents.select(
        *(named(name).alias(f"kept_{i}") for i, name in enumerate(passthrough_columns)),
        text_or_empty().alias("text"),
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *computed_schema.fields])

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in split_batches_by_size(batches, "text"):
            mapper = mapper or mapper_factory()
            yield pa.record_batch(
                [*batch.columns[:-1], *mapper(batch["text"])], output_schema.names
            )

    return input_df.mapInArrow(map_batches, output_schema).toDF(
        *passthrough_columns, *computed_schema.names
    )
