"""File format that stores token ids as compressed bit or byte planes.

Token ids are split into fixed-size chunks. Each chunk is transposed so that plane p holds bit p
(or byte p) of every id, and each plane is compressed as one zstandard frame. High-order planes are
nearly constant and compress very well; planes above the chunk's maximum id are omitted.

File layout (all numbers little-endian):

    frames           compressed planes, chunk by chunk
    chunk index      per chunk: offset, token count, plane count, size of each frame
    document index   per document: document id, validity flag for that id, token count
    footer           chunk count, document count, bits per plane, MAGIC
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from marquee.llm.batches import sizes_to_offsets

MAGIC = b"IDPLANE1"

_FOOTER_FORMAT = "<QQB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<i8")])


def _chunk_entry_dtype(plane_bits: int) -> np.dtype:
    base_fields = [("offset", "<i8"), ("n_ids", "<i4"), ("n_planes", "u1")]
    return np.dtype([*base_fields, ("sizes", "<i4", (32 // plane_bits,))])


def to_planes(ids: np.ndarray, plane_bits: int) -> Iterator[bytes]:
    for shift in range(0, int(ids.max()).bit_length(), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        yield (np.packbits(plane & 1) if plane_bits == 1 else plane).tobytes()


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    ids = np.zeros(n_ids, "<u4")
    for plane_index, plane_bytes in enumerate(planes):
        plane = np.frombuffer(plane_bytes, np.uint8)
        values = np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane
        ids |= values.astype("<u4") << plane_index * plane_bits
    return ids


class PlaneWriter:
    """Streaming writer for a plane file. Buffers less than one chunk of token ids between calls."""

    def __init__(self, sink: pa.NativeFile, ids_per_chunk: int, plane_bits: int):
        self._sink = sink
        self._chunk_ids = ids_per_chunk
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.zeros(0, "<u4")
        self._chunks, self._documents = [], []
        self.n_ids = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        entries = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
        entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
        entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        entries["n_ids"] = np.diff(offsets)
        self._documents.append(entries)
        self.n_ids += len(ids)
        self.n_documents += len(entries)
        self._waiting = np.concatenate((self._waiting, ids))
        while len(self._waiting) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        self._sink.write(
            np.array(self._chunks, _chunk_entry_dtype(self._plane_bits)).tobytes()
        )
        self._sink.write(b"".join(entries.tobytes() for entries in self._documents))
        counts = len(self._chunks), self.n_documents
        self._sink.write(struct.pack(_FOOTER_FORMAT, *counts, self._plane_bits, MAGIC))

    def _write_chunk(self) -> None:
        ids, self._waiting = np.split(self._waiting, [self._chunk_ids])
        frames = [
            self._compressor.compress(plane)
            for plane in to_planes(ids, self._plane_bits)
        ]
        sizes = [*map(len, frames)] + [0] * (32 // self._plane_bits - len(frames))
        self._chunks.append((self._sink.tell(), len(ids), len(frames), sizes))
        self._sink.write(b"".join(frames))


class PlaneReader:
    """Random-access reader for the token ids in a plane file.

    Attributes:
        doc_ids: Document ids in file order.
        bounds: Token offsets. Document i spans the range `[bounds[i], bounds[i + 1])`.
    """

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - _FOOTER_BYTES
        footer = source.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a complete file of id planes")
        n_chunks, n_docs, self._plane_bits, _ = struct.unpack(_FOOTER_FORMAT, footer)
        chunk_dtype = _chunk_entry_dtype(self._plane_bits)
        index_size = n_chunks * chunk_dtype.itemsize + n_docs * _DOCUMENT_DTYPE.itemsize
        indexes = source.read_at(index_size, footer_offset - index_size)
        documents = np.frombuffer(
            indexes, _DOCUMENT_DTYPE, n_docs, n_chunks * chunk_dtype.itemsize
        )
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._chunks = np.frombuffer(indexes, chunk_dtype, n_chunks)
        self._chunk_bounds = sizes_to_offsets(self._chunks["n_ids"])
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = sizes_to_offsets(documents["n_ids"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, reading only the chunks that contain them."""
        first_chunk = np.searchsorted(self._chunk_bounds, start, "right") - 1
        chunks = self._chunks[first_chunk : np.searchsorted(self._chunk_bounds, end)]
        ids = np.concatenate([np.zeros(0, "<u4"), *map(self._read_chunk, chunks)])
        return ids[start - self._chunk_bounds[first_chunk] :][: end - start]

    def _read_chunk(self, entry: np.void) -> np.ndarray:
        offsets = sizes_to_offsets(entry["sizes"][: entry["n_planes"]]).tolist()
        frames = self._source.read_at(offsets[-1], int(entry["offset"]))
        planes = [
            self._decompressor.decompress(frames[a:b])
            for a, b in zip(offsets, offsets[1:])
        ]
        return from_planes(planes, entry["n_ids"], self._plane_bits)
