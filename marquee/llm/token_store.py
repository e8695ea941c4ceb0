"""Storage for a corpus as a single stream of token ids, in compressed byte- or bit-plane files.

A store is a directory of data files (see `plane_files`) and a Parquet table, `manifest`, that lists
them. Each task attempt writes uniquely named files, which become part of the store only when Spark
commits the manifest. Failed or retried tasks therefore cannot corrupt the store.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import split_batches_by_size, list_array, pieces
from marquee.llm.byte_bpe import TextEncoder
from marquee.llm.expressions import text_or_empty
from marquee.llm.plane_files import PlaneReader, PlaneWriter
from marquee.session import get_shuffle_partitions
from marquee.sources.filesystem import StoragePath

_MANIFEST_SCHEMA = (
    "part long, sequence long, file string, n_documents long, n_tokens long"
)
_IDS_PER_READ = 1 << 21


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def write_token_store(
    documents: DataFrame,
    store_path: str,
    tokenizer_path: str,
    eos_id: int = 0,
    ids_per_chunk: int = 1 << 16,
    plane_bits: int = 8,
    file_ids: int = 1 << 27,
) -> None:
    """Tokenise documents and write their token ids in `doc_id` order, ending each with `eos_id`.

    Rows are not deduplicated. A null or empty text produces only `eos_id`. Null `doc_id`s sort
    last, and ties are broken by text. Empty input produces a store with no data files.
    Columns other than `doc_id` and `text` are ignored.

    Args:
        store_path: Output directory, accessible to Spark and PyArrow. Must not already hold a store.
        tokenizer_path: Path to a tokenizer definition for the `tokenizers` library.
        ids_per_chunk: Number of token ids that are transposed and compressed together.
        plane_bits: 8 for byte planes, or 1 for bit planes.
        file_ids: Number of token ids after which a task rolls over to a new file.
    """
    if plane_bits not in (1, 8) or ids_per_chunk < 1:
        raise ValueError("planes have 1 or 8 bits, and chunks at least one id")
    spark = documents.sparkSession
    store_path = StoragePath(spark, store_path).uri
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = None
        for batch in split_batches_by_size(batches, "text", 2 << 20):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(store_path)
        partition_id = TaskContext.get().partitionId()
        token_batches = tokenise_batches(batches)
        for sequence, first_batch in enumerate(token_batches):
            file_name = f"{partition_id:06}-{sequence:04}-{uuid.uuid4().hex}.planes"
            with filesystem.open_output_stream(f"{root}/{file_name}") as sink:
                writer = PlaneWriter(sink, ids_per_chunk, plane_bits)
                for token_batch in chain([first_batch], token_batches):
                    writer.add(*token_batch)
                    if writer.n_ids >= file_ids:
                        break
                writer.finish()
            entry = {"part": partition_id, "sequence": sequence, "file": file_name}
            counts = {"n_documents": writer.n_documents, "n_tokens": writer.n_ids}
            yield pa.RecordBatch.from_pylist([entry | counts])

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    sort_key = F.col("doc_id").asc_nulls_last()
    (
        documents.select(F.col("doc_id").cast("long"), text)
        # Include a text prefix so that a heavily skewed doc_id can be split across partitions.
        .repartitionByRange(sort_key, F.substring("text", 1, 16))
        .sortWithinPartitions(sort_key, "text")
        .mapInArrow(write_files, _MANIFEST_SCHEMA)
        .write.parquet(f"{store_path}/manifest")
    )


def read_manifest(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per data file, with its global token offset as `start`."""
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{store_path}/manifest")
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part", "sequence"))
    return files.withColumn("start", cumulative_tokens - F.col("n_tokens"))


def read_token_store(
    spark: SparkSession, store_path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a store's data files into one row per document.

    Returns:
        `doc_id`; `start`, the document's global token offset; `n_tokens`; `ids_crc32`, the CRC-32
        of its token ids as little-endian 32-bit integers; and `ids` if `with_ids` is true.
    """
    store_path = StoragePath(spark, store_path).uri

    def read_documents(
        reader: PlaneReader, file_offset: int
    ) -> Iterator[pa.RecordBatch]:
        for start, end in pieces(reader.bounds, _IDS_PER_READ):
            offsets = reader.bounds[start : end + 1]
            ids = reader.read(offsets[0], offsets[-1])
            columns = {
                "doc_id": reader.doc_ids[start:end],
                "start": file_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": list(
                    map(zlib.crc32, np.split(ids, offsets[1:-1] - offsets[0]))
                ),
            }
            if with_ids:
                columns["ids"] = list_array(ids.astype(np.int64), offsets - offsets[0])
            yield pa.record_batch(columns)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(store_path)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
                yield from read_documents(PlaneReader(source), entry["start"])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    files = read_manifest(spark, store_path).repartition(get_shuffle_partitions(spark))
    return files.mapInArrow(
        read_files, f"{schema}, ids array<long>" if with_ids else schema
    )
