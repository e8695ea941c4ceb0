"""Detect benchmark items inside documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is close to zero between a short item and a long
document even if the document fully contains the item. The items are therefore partitioned by size.
For each partition, documents are split into windows about as large as its items. This turns the
containment threshold into a lower bound on the probability of a MinHash collision between an item
and some window, regardless of how the item's shingles are distributed over the document. That bound
determines how many hashes the partition needs. A document and an item that collide on any hash form
a candidate pair, which is then verified exactly. Items shorter than a shingle get their own
partitions, for which the documents are shingled at the items' length.

The benchmark is the query set. It is broadcast in blocks of bounded size, each of which takes one
pass over the documents. The documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import (
    sizes_to_offsets,
    list_array,
    map_texts,
    offsets_to_parent_indices,
    concat_ranges,
)
from marquee.llm.expressions import WORD_PATTERN, make_passthrough_aliases
from marquee.llm.words import Words, sorted_unique, permute_hashes, hash_shingles
from marquee.sources.scratch import checkpointed

_MATCHES_SCHEMA = (
    "matches array<struct<item_id: long, item_shingles: long, shared_shingles: long>>"
)

# Estimated index overhead per item, in addition to its text.
_ITEM_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class ContainmentConfig:
    """Parameters for the containment search.

    Attributes:
        threshold: Minimum fraction of the item's distinct shingles that the document must contain.
        shingle_words: Words per shingle.
        miss_rate: False negative probability for a document exactly at the threshold.
        block_bytes: Approximate size of each benchmark block that is broadcast and indexed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_bytes: int = 8 << 20

    def hashes_needed(self, min_shingles: int, window_size: int) -> int:
        """Return the number of hash functions needed to stay within `miss_rate`.

        An item of n shingles collides with a window if a shared shingle has the minimum hash of
        their union. At least threshold * n shingles are shared, and each is in a union of fewer
        than n + window_size shingles.
        """
        collision_probability = (
            self.threshold * min_shingles / (min_shingles + window_size)
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_probability))


class _SizePartition:
    """MinHash tables for items that have at most `window_size` distinct shingles."""

    def __init__(
        self,
        items: np.ndarray,
        shingle_sets: list[np.ndarray],
        window_size: int,
        config: ContainmentConfig,
    ):
        self._window = window_size
        sizes = [len(shingles) for shingles in shingle_sets]
        starts = sizes_to_offsets(sizes)[:-1]
        self._tables = []
        num_hashes = config.hashes_needed(min(sizes), window_size)
        for permuted in permute_hashes(np.concatenate(shingle_sets), num_hashes):
            minhashes = np.minimum.reduceat(permuted, starts)
            order = np.argsort(minhashes)
            self._tables.append((minhashes[order], items[order]))
        # Prefilter on the low bits of each MinHash so that most windows skip the table lookup.
        self._mask = np.uint32(
            (1 << min((num_hashes * len(shingle_sets) * 64).bit_length(), 24)) - 1
        )
        self._seen = np.zeros(int(self._mask) + 1, bool)
        for minhashes, _ in self._tables:
            self._seen[minhashes & self._mask] = True

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return pairs with a MinHash collision in any window, packed as `document << 32 | item`."""
        window_counts = -(-np.diff(offsets) // self._window)
        documents = offsets_to_parent_indices(sizes_to_offsets(window_counts))
        starts = (
            offsets[documents]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * self._window
        )
        pairs_per_table = []
        for permuted, (item_minhashes, items) in zip(
            permute_hashes(hashes, len(self._tables)), self._tables
        ):
            minhashes = np.minimum.reduceat(permuted, starts)
            windows = np.flatnonzero(self._seen.take(minhashes & self._mask))
            hit_starts = np.searchsorted(item_minhashes, minhashes[windows])
            hit_counts = (
                np.searchsorted(item_minhashes, minhashes[windows], "right")
                - hit_starts
            )
            pairs = (
                np.repeat(documents[windows], hit_counts) << 32
                | items[concat_ranges(hit_starts, hit_counts)]
            )
            pairs_per_table.append(sorted_unique(pairs))
        return sorted_unique(np.concatenate(pairs_per_table))


class ItemIndex:
    """An index over one block of benchmark items.

    Items are partitioned by shingle width and by shingle count, rounded up to a power of two.
    """

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        self._search = config
        self._item_ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        hashes, offsets = hash_shingles(texts, config.shingle_words)
        self._sets = [
            sorted_unique(shingles) for shingles in np.split(hashes, offsets[1:-1])
        ]
        widths = np.diff(Words(texts).bounds).clip(1, config.shingle_words)
        window_sizes = np.array(
            [1 << (len(shingles) - 1).bit_length() for shingles in self._sets]
        )
        self._partitions = {width: [] for width in sorted_unique(widths).tolist()}
        for width, partitions in self._partitions.items():
            for window_size in sorted_unique(window_sizes[widths == width]):
                item_indices = np.flatnonzero(
                    (widths == width) & (window_sizes == window_size)
                )
                shingle_sets = [self._sets[i] for i in item_indices]
                partitions.append(
                    _SizePartition(item_indices, shingle_sets, int(window_size), config)
                )

    def _verified(
        self, texts: pa.Array, width: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Verify the candidate pairs for one shingle width and yield those meeting the threshold.

        Each result is (document index, item index, item shingle count, shared shingle count).
        """
        hashes, offsets = hash_shingles(texts, width)
        pairs = [
            partition.candidates(hashes, offsets)
            for partition in self._partitions[width]
        ]
        current_doc, doc_shingles = None, None
        for pair in np.sort(np.concatenate(pairs)).tolist():
            document, item = divmod(pair, 1 << 32)
            if document != current_doc:
                current_doc = document
                doc_shingles = np.sort(
                    hashes[offsets[document] : offsets[document + 1]]
                )
            item_shingles = self._sets[item]
            num_shared = np.count_nonzero(
                doc_shingles.take(doc_shingles.searchsorted(item_shingles), mode="clip")
                == item_shingles
            )
            if num_shared / len(item_shingles) >= self._search.threshold:
                yield document, item, len(item_shingles), num_shared

    def matches(self, texts: pa.Array) -> list[pa.Array]:
        """Return a single column listing the items that each text contains."""
        verified = sorted(
            row for width in self._partitions for row in self._verified(texts, width)
        )
        documents, items, item_sizes, shared_counts = (
            np.array(verified, np.int64).reshape(-1, 4).T
        )
        match_structs = pa.StructArray.from_arrays(
            [self._item_ids.take(items), item_sizes, shared_counts],
            ["item_id", "item_shingles", "shared_shingles"],
        )
        return [
            list_array(
                match_structs, np.searchsorted(documents, np.arange(len(texts) + 1))
            )
        ]


def _broadcast_item_blocks(
    benchmark: DataFrame, config: ContainmentConfig
) -> Iterator[Broadcast]:
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    items_df = items_df.filter(F.col("text").rlike(WORD_PATTERN)).distinct()
    (total_bytes,) = items_df.agg(
        F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()
    num_blocks = math.ceil((total_bytes or 0) / config.block_bytes)
    for block_index in range(num_blocks):
        in_block = (
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        block = items_df.filter(in_block).toArrow()
        if len(block):
            yield benchmark.sparkSession.sparkContext.broadcast(block)


def _with_matches(
    documents: DataFrame,
    block: Broadcast,
    config: ContainmentConfig,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    return map_texts(
        documents,
        lambda: ItemIndex(block.value, config).matches,
        _MATCHES_SCHEMA,
        passthrough_columns,
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Find all pairs where a document (`doc_id`, `text`) contains an item (`item_id`, `text`).

    Matching ignores case, punctuation and whitespace. An item that is null or has no words matches
    nothing; one shorter than a shingle matches wherever all its words appear consecutively. Items
    are deduplicated, duplicate documents are each reported, and ids may be null. Other columns are
    ignored. If either input is empty, the result is empty.

    Returns:
        `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and their ratio, `containment`.
    """
    matches_df = documents.select(
        "doc_id", F.lit(None).cast(_MATCHES_SCHEMA.split(" ", 1)[1])
    ).limit(0)
    for block in _broadcast_item_blocks(benchmark, config):
        matches_df = matches_df.union(
            _with_matches(documents, block, config, ["doc_id"])
        )
    pairs_df = matches_df.toDF("doc_id", "matches").select(
        "doc_id", F.inline("matches")
    )
    return pairs_df.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds an item, preserving all columns."""
    aliases = make_passthrough_aliases(documents.columns)
    clean_df = documents.toDF(*aliases)
    for block_index, block in enumerate(_broadcast_item_blocks(benchmark, config)):
        matches_df = _with_matches(
            checkpointed(clean_df) if block_index else clean_df, block, config, aliases
        )
        clean_df = matches_df.filter(F.size("matches") == 0).drop("matches")
    return clean_df.toDF(*documents.columns)
