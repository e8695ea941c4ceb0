"""Exact substring deduplication using a partitioned sparse suffix array.

A *window* is any `min_bytes` consecutive bytes of a text. Its *anchor* is a content-defined
substring a quarter of its length, so identical windows have identical anchors at the same offset.
Only suffixes that start at anchors are indexed, each with its *context*: the text covered by its
windows. The suffix array is partitioned by anchor, so all occurrences of a window fall in the same
partition.

1. Split each text into contexts, keeping only their hashes and positions.
2. Drop anchors that occur once, and deduplicate identical contexts while keeping a count. Even a
   passage shared by a third of all documents is then a single suffix.
3. Fetch the bytes of the remaining contexts and scan each partition's interval tree for repeat
   groups (see `suffixes`).
4. Join the groups back to every occurrence of their contexts.

A skewed anchor, with too many distinct contexts for one task, is split into individual windows
whose groups are found by aggregation. Both paths find the same repeated bytes.

Word-level repeats use the same steps, with each word replaced by a fixed-width hash.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    split_batches_by_size,
    list_array,
    map_texts,
    offsets_to_parent_indices,
    align_batches_to_groups,
)
from marquee.llm.expressions import (
    ROW_KEY,
    WORD_PATTERN,
    doc_id_from_key,
    let,
    row_key,
    text_or_empty,
)
from marquee.llm.suffixes import split_by_anchor, find_maximal_repeats
from marquee.operators.skew import prepare_for_skew_join
from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import checkpointed, staged

MIN_BYTES = 400
MIN_WORDS = 50
CONTEXTS_PER_PART = 20_000

_CODE_BYTES = 7
_ASCII_MASK = int("7f" * _CODE_BYTES, 16)
_CONTEXT_KEY = ["anchor", "context"]
_SEGMENT_FIELDS = [*_CONTEXT_KEY, "start", "size", "lead"]
_SEGMENTS_SCHEMA = "segments array<struct<anchor: long, context: long, start: int, size: int, lead: int>>"
_MEMBERSHIPS_SCHEMA = "anchor long, context long, piece binary, offset int, length int"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _select_covering_segments(
    texts: np.ndarray, contexts: np.ndarray, blocks: np.ndarray
) -> np.ndarray:
    """Return a mask of segments sufficient to cover the same bytes and detect them as repeated.

    Periodic text, such as a line of dashes, produces runs of identical contexts. Only the first
    and last segment of a run, plus one per window-sized block, are needed.
    """
    same_as_prev = (texts[1:] == texts[:-1]) & (contexts[1:] == contexts[:-1])
    keep_mask = np.ones(len(texts), bool)
    keep_mask[1:-1] = ~(
        same_as_prev[:-1] & same_as_prev[1:] & (blocks[1:-1] == blocks[:-2])
    )
    return keep_mask


def _extract_segments(min_bytes: int, united: bool, texts: pa.Array) -> list[pa.Array]:
    data, bounds = flatten_bytes(texts)
    anchor_bytes = max(min_bytes // 4, 1)
    content = data.tobytes()
    starts, anchors, ends, counts = split_by_anchor(
        data, bounds, min_bytes, anchor_bytes
    )

    def hash_ranges(lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        slices = map(content.__getitem__, map(slice, lows.tolist(), highs.tolist()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64).view(
            np.int64
        )

    offsets = starts - np.repeat(bounds[:-1], counts)
    context_hashes = hash_ranges(starts, ends)
    fields = [hash_ranges(anchors, anchors + anchor_bytes), context_hashes]
    fields += [
        field.astype(np.int32) for field in (offsets, ends - starts, anchors - starts)
    ]
    if united:
        row_indices = offsets_to_parent_indices(sizes_to_offsets(counts))
        keep_mask = _select_covering_segments(
            row_indices, context_hashes, offsets // min_bytes
        )
        fields = [field[keep_mask] for field in fields]
        counts = np.bincount(row_indices[keep_mask], minlength=len(texts))
    return [
        list_array(
            pa.StructArray.from_arrays(fields, _SEGMENT_FIELDS),
            sizes_to_offsets(counts),
        )
    ]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _scan_parts(
    min_bytes: int, united: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeat groups within each context, merged across groups if `united`."""
    for batch, bounds in align_batches_to_groups(batches, ["anchor"]):
        contents, leads, counts = (
            batch[name].to_pylist() for name in ("bytes", "lead", "count")
        )
        spans_by_key = defaultdict(list)
        for start, end in zip(bounds, bounds[1:]):
            # Two copies of a context are enough to detect a repeat, so cap the count at two.
            rows = [
                row for row in range(start, end) for _ in range(min(counts[row], 2))
            ]
            partition = [contents[row] for row in rows], [leads[row] for row in rows]
            for members, n_before, n_after in find_maximal_repeats(
                *partition, min_bytes
            ):
                content = contents[rows[members[0]]]
                lead = leads[rows[members[0]]]
                repeat = content[lead - n_before : lead + n_after]
                digest = None if united else xxhash.xxh3_128_digest(repeat)
                for row in {rows[member] for member in members}:
                    spans_by_key[row, digest].append(
                        (leads[row] - n_before, leads[row] + n_after)
                    )
        records = [
            (*key, a, b - a)
            for key, spans in spans_by_key.items()
            for a, b in _merge_spans(spans)
        ]
        if records:
            rows, digests, offsets, lengths = zip(*records)
            columns = {key: batch[key].take(list(rows)) for key in _CONTEXT_KEY}
            columns["piece"] = pa.array(digests, pa.binary())
            columns["offset"] = pa.array(offsets, pa.int32())
            columns["length"] = pa.array(lengths, pa.int32())
            yield pa.record_batch(columns)


def _find_repeated_windows(contexts: DataFrame, min_bytes: int) -> DataFrame:
    """Find repeats by grouping on each window's hash. Same output schema as `_scan_parts`."""
    offsets = F.sequence(F.lit(0), F.length("bytes") - min_bytes)
    window_hash = F.unhex(F.md5(F.substring("bytes", F.col("offset") + 1, min_bytes)))
    windows = contexts.withColumn("offset", F.explode(offsets)).withColumn(
        "piece", window_hash
    )
    repeated = (
        windows.groupBy("piece").agg(F.sum("count").alias("total")).filter("total > 1")
    )
    matched = windows.join(prepare_for_skew_join(repeated), "piece", "left_semi")
    return matched.select(
        *_CONTEXT_KEY, "piece", "offset", F.lit(min_bytes).alias("length")
    )


def _with_context_bytes(
    contexts: DataFrame, texts: DataFrame, text_col: Column
) -> DataFrame:
    """Fetch the bytes of each context from one of the texts that contain it."""

    def attach_bytes(text_bytes: Column, context: Column) -> Column:
        content = F.substring(text_bytes, context["start"] + 1, context["size"])
        return context.withField("bytes", content).dropFields("start", "size")

    context_list = F.collect_list(F.struct(*_SEGMENT_FIELDS, "count")).alias("wanted")
    per_text = prepare_for_skew_join(contexts.groupBy(ROW_KEY).agg(context_list)).hint(
        "shuffle_hash"
    )
    with_bytes = let(
        text_col.cast("binary"),
        lambda data: F.transform("wanted", lambda c: attach_bytes(data, c)),
    )
    return texts.join(per_text, ROW_KEY).select(F.inline(with_bytes))


def _find_occurrences(
    texts: DataFrame, text_col: Column, min_bytes: int, part_contexts: int, united: bool
) -> DataFrame:
    """Return the row key, `piece`, `start` and `end` of each repeat occurrence in `text_col`."""
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    input_df = texts.withColumn("text", text_col)
    segmented = map_texts(
        input_df,
        lambda: partial(_extract_segments, min_bytes, united),
        _SEGMENTS_SCHEMA,
        ROW_KEY,
    )
    with staged(segmented.select(*ROW_KEY, F.inline("segments"))) as segments:
        repeated = prepare_for_skew_join(
            segments.groupBy("anchor").count().filter("count > 1")
        )
        candidates = checkpointed(
            segments.join(repeated.hint("shuffle_hash"), "anchor", "left_semi")
        )

    first_location = [
        F.first(name).alias(name) for name in (*ROW_KEY, "start", "size", "lead")
    ]
    contexts = checkpointed(
        candidates.groupBy(_CONTEXT_KEY).agg(
            F.count("*").alias("count"), *first_location
        )
    )
    hot_anchors = checkpointed(
        contexts.groupBy("anchor").count().filter(F.col("count") > part_contexts)
    )

    def scan_contexts(contexts_df: DataFrame) -> DataFrame:
        n_partitions = get_shuffle_partitions(texts.sparkSession)
        with_bytes = _with_context_bytes(contexts_df, texts, text_col)
        partitioned = with_bytes.repartition(
            n_partitions, "anchor"
        ).sortWithinPartitions("anchor")
        return partitioned.mapInArrow(
            partial(_scan_parts, min_bytes, united), _MEMBERSHIPS_SCHEMA
        )

    if hot_anchors.isEmpty():
        groups = scan_contexts(contexts)
    else:
        regular, skewed = (
            contexts.join(hot_anchors, "anchor", how)
            for how in ("left_anti", "left_semi")
        )
        windows = _find_repeated_windows(
            _with_context_bytes(skewed, texts, text_col), min_bytes
        )
        groups = scan_contexts(regular).union(windows)
    start = F.col("start") + F.col("offset")
    return candidates.join(groups, _CONTEXT_KEY).select(
        *ROW_KEY, "piece", start.alias("start"), (start + F.col("length")).alias("end")
    )


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(*row_key(), text_or_empty().alias("text"))


def find_repeat_groups(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    part_contexts: int = CONTEXTS_PER_PART,
) -> DataFrame:
    """Extend repeated windows to maximal repeats and return every occurrence.

    The scan finds a repeat as separate pieces, one per anchor. This function chains pieces that
    overlap in all their occurrences. If a long substring of a repeat has additional occurrences,
    that substring and the text on either side form separate groups. Nulls, duplicate rows and
    other edge cases are handled as in `remove_repeats`.

    Returns:
        `group_id`, `n_occurrences`, `doc_id`, and the byte offsets `start` and `end` (exclusive).
    """
    texts = _select_keyed_texts(documents)
    occurrences = checkpointed(
        _find_occurrences(texts, F.col("text"), min_bytes, part_contexts, False)
    )
    first_occurrences = occurrences.groupBy("piece").agg(
        F.min(F.struct(*ROW_KEY, "start", "end")).alias("first")
    )
    # Pieces of the same repeat have identical positions relative to their first occurrence.
    position_hash = F.xxhash64(*ROW_KEY, F.col("start") - F.col("first.start"))
    signature = F.sum(position_hash.cast("decimal(20)")).alias("shape")
    by_piece = occurrences.join(
        prepare_for_skew_join(first_occurrences), "piece"
    ).groupBy("piece", "first")
    signatures = by_piece.agg(signature, F.count("*").alias("n_occurrences")).select(
        "*", "first.*"
    )

    window_spec = Window.partitionBy(*ROW_KEY, "shape").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_chain_start = F.coalesce(
        prev_max_end - F.col("start") < min_bytes - 1, F.lit(True)
    )
    chain_end = F.max("end").over(Window.partitionBy(*ROW_KEY, "shape", "chain"))
    chain_heads = (
        signatures.withColumn("opens", is_chain_start)
        .withColumn("chain", F.count_if("opens").over(window_spec))
        .withColumn("length", chain_end - F.col("start"))
        .filter("opens")
    )
    return occurrences.join(
        chain_heads.select("piece", "length", "n_occurrences"), "piece"
    ).select(
        F.lower(F.hex("piece")).alias("group_id"),
        "n_occurrences",
        doc_id_from_key("id_key").alias("doc_id"),
        "start",
        (F.col("start") + F.col("length")).alias("end"),
    )


def _encode_word_hashes() -> Column:
    """Encode `text` as fixed-width ASCII word hashes, so byte offsets map to word offsets."""

    def hash_word(word: Column) -> Column:
        return F.lpad(
            F.hex(F.xxhash64(word).bitwiseAND(_ASCII_MASK)), 2 * _CODE_BYTES, "0"
        )

    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    return F.unhex(F.array_join(F.transform(words, hash_word), "")).cast("string")


def _to_word_spans(spans: list[list[int]] | None) -> list[tuple[int, int]]:
    """Convert byte spans over word hashes to merged word spans.

    Partly covered hashes are excluded, since different hashes can share a prefix or suffix.
    """
    merged = _merge_spans(map(tuple, spans or ()))
    return [
        (math.ceil(start / _CODE_BYTES), end // _CODE_BYTES) for start, end in merged
    ]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "bytes"):
        removed_spans, kept_bytes = [], []
        for content, spans in zip(
            batch["bytes"].to_pylist(), batch["spans"].to_pylist()
        ):
            removed_spans.append(_merge_spans(map(tuple, spans or ())))
            offsets = [
                0,
                *(offset for span in removed_spans[-1] for offset in span),
                len(content),
            ]
            kept_bytes.append(
                b"".join(content[a:b] for a, b in zip(offsets[::2], offsets[1::2]))
            )
        columns = [batch["doc_id"], np.diff(flatten_bytes(batch["bytes"])[1])]
        columns += [
            pa.array(removed_spans, _SPANS_TYPE),
            pa.array(kept_bytes, pa.binary()),
        ]
        result = pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])
        if "code_spans" in batch.schema.names:
            passages = map(_to_word_spans, batch["code_spans"].to_pylist())
            result = result.append_column("passages", pa.array(passages, _SPANS_TYPE))
        yield result


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    part_contexts: int = CONTEXTS_PER_PART,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    Text is treated as UTF-8 and null text as empty. Repeats may overlap or occur within a single
    document, but never cross document boundaries. All occurrences are removed, including the
    first. Each row is a separate document, so duplicate rows count as repeats of each other. Ids
    may be null or duplicated, columns other than `doc_id` and `text` are ignored, and empty input
    produces an empty result.

    Args:
        part_contexts: Maximum number of distinct contexts per anchor to scan in a single task.
        min_words: If set, also report repeated sequences of at least this many words, regardless
            of byte length. Case and word separators are ignored. Does not affect what is removed.

    Returns:
        One row per document: `doc_id`; `n_bytes`; `removed`, the merged spans as (start, end) byte
        offsets; and `kept`, the remaining bytes. A span may start or end inside a multi-byte
        character. If `min_words` is set, also `passages`, the merged repeated spans as
        (start, end) word offsets.
    """
    if min_words is not None and min_words < 1:
        raise ValueError("a passage has at least one word")
    texts = _select_keyed_texts(documents)

    def collect_spans(
        text_col: Column, window_bytes: int, output_col: str
    ) -> DataFrame:
        occurrences = _find_occurrences(
            texts, text_col, window_bytes, part_contexts, True
        )
        spans = occurrences.groupBy(ROW_KEY).agg(
            F.collect_set(F.array("start", "end")).alias(output_col)
        )
        return prepare_for_skew_join(spans).hint("shuffle_hash")

    # These joins and the joins that fetch context bytes reuse a single shuffle of the texts.
    with_spans = texts.join(
        collect_spans(F.col("text"), min_bytes, "spans"), ROW_KEY, "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    if min_words:
        code_spans = collect_spans(
            _encode_word_hashes(), min_words * _CODE_BYTES, "code_spans"
        )
        with_spans = with_spans.join(code_spans, ROW_KEY, "left")
        schema += ", passages array<struct<start: int, end: int>>"
    columns = {
        "doc_id": doc_id_from_key("id_key"),
        "bytes": F.col("text").cast("binary"),
    }
    return (
        with_spans.withColumns(columns)
        .drop(*ROW_KEY, "text")
        .mapInArrow(_remove_spans, schema)
    )
