"""SentencePiece encoding with source byte offsets for every token, and decoding.

Text is normalised here, recording the source offset of each normalised byte. SentencePiece then
tokenises the result with its own normalisation disabled. The tokens cover the normalised text with
no gaps or overlaps, so their boundaries can be mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from marquee.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    map_texts,
    pieces,
)
from marquee.llm.expressions import text_or_empty
from marquee.llm.normaliser import SPACE, AlignedTexts, Normaliser
from marquee.llm.word_cache import WordCache

_IDS_PER_CALL = 1 << 18


class PieceCodec:
    """Per-task encoder and decoder for a serialised SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        self._normaliser = Normaliser(model)
        segmenter_model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        segmenter_model.normalizer_spec.precompiled_charsmap = b""
        segmenter_model.normalizer_spec.add_dummy_prefix = False
        segmenter_model.normalizer_spec.remove_extra_whitespaces = False
        self._segmenter = SentencePieceProcessor(
            model_proto=segmenter_model.SerializeToString()
        )
        self._decoder = SentencePieceProcessor(model_proto=model_bytes)
        surface_forms = [
            "?" if p.type == p.BYTE else p.piece.replace("▁", " ") for p in model.pieces
        ]
        self._widths = np.array([len(surface.encode()) for surface in surface_forms])
        trainer_spec = model.trainer_spec
        can_cache_words = (
            trainer_spec.model_type == trainer_spec.BPE
            and trainer_spec.byte_fallback
            and not re.search("[^ \0] ", "\0".join(surface_forms))
        )
        self._cache = (
            WordCache(self._segment_words, self._widths) if can_cache_words else None
        )

    def encode(self, texts: pa.Array, add_ends: bool) -> tuple[np.ndarray, ...]:
        """Return flat token ids, their start and end byte offsets, and per-text token offsets."""
        data, source_offsets = flatten_bytes(texts)
        normalised = self._normaliser.normalise(data, source_offsets)
        ids, byte_lengths, offsets = self._segment(normalised)
        token_starts = sizes_to_offsets(byte_lengths)[:-1]
        # When a character is split into byte-fallback tokens, the last token gets its whole span.
        while len(
            mid_character := np.flatnonzero(
                normalised.data[token_starts] & 0xC0 == 0x80
            )
        ):
            token_starts[mid_character] -= 1
        token_counts = np.diff(offsets)
        starts = normalised.sources[token_starts] - np.repeat(
            source_offsets[:-1], token_counts
        )
        ends = np.roll(starts, -1)
        ends[offsets[1:][token_counts > 0] - 1] = (
            normalised.source_ends - source_offsets[:-1]
        )[token_counts > 0]
        if add_ends:
            positions = np.repeat(offsets, 2)[1:-1]
            bos_eos_ids = np.tile(
                [self._decoder.bos_id(), self._decoder.eos_id()], len(token_counts)
            )
            bos_eos_offsets = np.outer(np.diff(source_offsets), [0, 1]).ravel()
            ids = np.insert(ids, positions, bos_eos_ids)
            starts = np.insert(starts, positions, bos_eos_offsets)
            ends = np.insert(ends, positions, bos_eos_offsets)
            offsets = sizes_to_offsets(token_counts + 2)
        return (
            ids.astype("<i4"),
            starts.astype(np.int32),
            ends.astype(np.int32),
            offsets,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        sequences = (
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            [self._decoder.decode(seq) if seq else "" for seq in sequences], pa.string()
        )

    def _segment(
        self, texts: AlignedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenise normalised texts into ids, their byte lengths and per-text token offsets."""
        if self._cache:
            is_space = texts.data == SPACE
            is_word_start = is_space & ~np.roll(is_space, 1)
            ids, offsets = self._cache.encode(texts.data, texts.bounds, is_word_start)
            return ids, self._widths[ids], offsets
        strings = binary_array(texts.data, texts.bounds).cast(pa.string()).to_pylist()
        tokens_per_text = self._segmenter.encode(strings, out_type=str, num_threads=1)
        tokens = list(chain.from_iterable(tokens_per_text))
        ids = np.array(
            [self._segmenter.piece_to_id(token) for token in tokens], np.int64
        )
        byte_lengths = np.array(
            [len(token.replace("▁", " ").encode()) for token in tokens], np.int64
        )
        return ids, byte_lengths, sizes_to_offsets(list(map(len, tokens_per_text)))

    def _segment_words(self, words: list[str]) -> Iterable[int]:
        return chain.from_iterable(self._segmenter.encode(words, num_threads=1))


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    add_ends: bool = True,
    packed: bool = False,
    decode: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each text to the same token ids as SentencePiece, with each token's byte span.

    Each input row gives one output row, regardless of its id, and no shuffle is needed. Null text
    is treated as empty and has no tokens. Invalid UTF-8 is replaced with U+FFFD before encoding.

    Args:
        add_ends: Add BOS and EOS tokens around each text. Their spans are empty.
        packed: Return `ids` as one binary value of little-endian int32s instead of an array.
        decode: Add a `decoded` column with the text decoded from the ids.
        keep: Input columns to pass through, except those that share a name with an output column.

    Returns:
        The pass-through columns, `n_tokens`, `ids`, `starts` and `ends`. The last two are offsets
        into the text's UTF-8 bytes, with `ends` exclusive.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def make_encoder() -> Callable[[pa.Array], list[pa.Array]]:
        codec = PieceCodec(broadcast_model.value)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids, starts, ends, offsets = codec.encode(texts, add_ends)
            columns = [
                pa.array(np.diff(offsets)),
                binary_array(ids, offsets) if packed else list_array(ids, offsets),
                list_array(starts, offsets),
                list_array(ends, offsets),
            ]
            return [*columns, codec.decode(ids, offsets)] if decode else columns

        return encode_batch

    ids_type = "binary" if packed else "array<int>"
    schema = f"n_tokens long, ids {ids_type}, starts array<int>, ends array<int>"
    sanitised_df = documents.withColumn("text", F.make_valid_utf8(text_or_empty()))
    return map_texts(
        sanitised_df,
        make_encoder,
        f"{schema}, decoded string" if decode else schema,
        keep,
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` array, returning `doc_id` and `text`. Null token ids are skipped."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(broadcast_model.value)
        for batch in batches:
            ids = batch["ids"].values.to_numpy()
            offsets = batch["ids"].offsets.to_numpy()
            for start, end in pieces(offsets, _IDS_PER_CALL):
                texts = codec.decode(ids, offsets[start : end + 1])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "text": texts}
                )

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    ids_df = encoded.select(F.col("doc_id").cast("long"), ids)
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")
