"""Jaccard similarity self-join on word shingles, with Bayesian pruning of candidate pairs.

1. Documents with identical shingle sets are collapsed into one *node*, so duplicates add no
   further work.
2. Nodes that share a MinHash band are candidate pairs. Their signatures are compared incrementally,
   and a pair is pruned once the posterior probability that it reaches the threshold falls below
   the tolerance (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
   similarity search", 2012). The remaining pairs connect nodes into *candidate groups*.
3. Text is shuffled only for nodes in a candidate group. Pairs within a group are pruned the same
   way, and the rest are verified with exact Jaccard similarity on the shingles.

Large buckets and groups are split into cells (see `tiles`). Each cell emits link counts and a
spanning forest, so shuffle volume never grows with the number of links. Only link counting needs
every cell of a group; finding candidate groups and clusters skips redundant cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import (
    binary_array,
    flatten_bytes,
    split_batches_by_size,
    map_texts,
    align_batches_to_groups,
)
from marquee.llm.expressions import (
    ROW_KEY,
    doc_id_from_key,
    named,
    row_key,
    text_or_empty,
)
from marquee.llm.tiles import (
    CELL_KEY,
    find_connected_components,
    replicate_to_cells,
    union_pairs,
    iter_cell_pairs,
    with_tile_counts,
)
from marquee.llm.words import sorted_unique, splitmix64, permute_hashes, hash_shingles
from marquee.network.contraction import contract_components, relabel_nodes
from marquee.operators.skew import prepare_for_skew_join
from marquee.sources.scratch import Scratch, checkpointed

_HASHES_PER_STEP = 32
_MAX_MATRIX_ENTRIES = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and partitioning settings for the similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of two linked documents.
        shingle_words: Words per shingle.
        band_hashes: MinHash values per band.
        tolerance: Posterior probability below which a pair is pruned. Also sets the number of
            bands, so that a pair at the threshold shares no band with at most this probability.
        tile_rows, tile_bytes: Average tile size, in nodes and in bytes of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_hashes: int = 5
    tolerance: float = 1e-6
    tile_rows: int = 1024
    tile_bytes: int = 4 << 20

    @property
    def bands(self) -> int:
        band_miss_prob = max(1 - self.threshold**self.band_hashes, self.tolerance)
        return math.ceil(math.log(self.tolerance) / math.log(band_miss_prob))

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum matches among `n_compared` MinHash values to remain a candidate.

        Values are truncated to one byte, so they match at a rate of J + (1 - J) / 256. After m
        matches in n, a uniform prior on that rate gives the posterior Beta(m + 1, n - m + 1), whose
        mass above a rate p is the probability that Binomial(n + 1, p) is at most m.
        """
        match_rate = min(self.threshold + (1 - self.threshold) / 256, 1 - 1e-12)
        posterior = 0.0
        for matches in range(n_compared):
            combinations = math.comb(n_compared + 1, matches)
            mismatches = n_compared + 1 - matches
            log_likelihood = matches * math.log(match_rate) + mismatches * math.log1p(
                -match_rate
            )
            posterior += math.exp(math.log(combinations) + log_likelihood)
            if posterior >= self.tolerance:
                return matches
        return n_compared


class BayesianPruner:
    """Compares MinHash signatures incrementally, pruning unlikely pairs as early as possible."""

    def __init__(self, rule: SimilarityConfig):
        ends = [*range(_HASHES_PER_STEP, rule.hashes, _HASHES_PER_STEP), rule.hashes]
        self._steps = [
            (slice(start, end), rule.fewest_matches(end))
            for start, end in zip([0, *ends], ends)
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.zeros(len(left), np.int64)
        for hash_slice, min_matches in self._steps:
            matches += np.count_nonzero(
                signatures[left, hash_slice] == signatures[right, hash_slice], 1
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def _shingle_sets(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [sorted_unique(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]


def _compute_sketches(rule: SimilarityConfig, texts: pa.Array) -> list[pa.Array]:
    hashes, offsets = hash_shingles(texts, rule.shingle_words)
    minhashes = [
        np.minimum.reduceat(permuted, offsets[:-1])
        for permuted in permute_hashes(hashes, rule.hashes)
    ]
    signatures = splitmix64(np.stack(minhashes, axis=1).astype(np.uint64)).astype(
        np.uint8
    )
    return [
        pa.array(
            [
                xxhash.xxh3_128_digest(shingles)
                for shingles in _shingle_sets(hashes, offsets)
            ]
        ),
        binary_array(signatures.ravel(), np.arange(len(texts) + 1) * rule.hashes),
        pa.array(np.diff(flatten_bytes(texts)[1])),
    ]


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(batch["signature"])[0].reshape(len(batch), -1)


def _connect_candidates(
    rule: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest over each cell's unpruned candidate pairs."""
    pruner = BayesianPruner(rule)
    for batch, offsets in align_batches_to_groups(batches, CELL_KEY):
        signatures = _signature_matrix(batch)
        roots = np.arange(len(batch))
        for left, right in iter_cell_pairs(batch, offsets):
            disconnected = roots[left] != roots[right]
            roots = union_pairs(
                roots,
                *pruner.survivors(signatures, left[disconnected], right[disconnected]),
            )
        edges = pa.record_batch(
            {"node": batch["node"], "neighbour": batch["node"].take(roots)}
        )
        yield edges.filter(roots != np.arange(len(batch)))


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes, computed as the incidence matrix times its transpose.

    Only the off-diagonal entries are meaningful.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    rows = np.repeat(
        np.arange(len(shingle_sets), dtype=np.int32), list(map(len, shingle_sets))
    )[order]
    is_repeat = np.diff(shingles[order]) == 0
    is_shared = np.r_[is_repeat, False] | np.r_[False, is_repeat]
    rows = rows[is_shared]
    columns = np.cumsum(np.r_[True, ~is_repeat][is_shared]) - 1
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)
    block_width = _MAX_MATRIX_ENTRIES // len(shingle_sets)
    for start in range(0, columns.max(initial=-1) + 1, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence = np.zeros(
            (len(shingle_sets), columns[block][-1] - start + 1), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _verify_candidates(
    rule: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning edge and a linked-document count for each node with a match in its cell."""
    pruner = BayesianPruner(rule)
    for batch, offsets in align_batches_to_groups(batches, CELL_KEY):
        hashed_chunks = (
            hash_shingles(b["text"], rule.shingle_words)
            for b in split_batches_by_size([batch], "text")
        )
        all_sets = (
            shingles for chunk in hashed_chunks for shingles in _shingle_sets(*chunk)
        )
        signatures = _signature_matrix(batch)
        copies = batch["copies"].to_numpy()
        roots = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in zip(offsets, offsets[1:]):
            cell_sets = list(islice(all_sets, end - start))
            sizes = np.array(list(map(len, cell_sets)))
            overlaps = _intersection_sizes(cell_sets)
            cell_roots = np.arange(len(cell_sets))
            for pairs in iter_cell_pairs(
                batch[start:end], np.array([0, len(cell_sets)])
            ):
                left, right = pruner.survivors(signatures[start:end], *pairs)
                n_shared = overlaps[left, right]
                is_similar = (
                    n_shared / (sizes[left] + sizes[right] - n_shared) >= rule.threshold
                )
                left, right = left[is_similar], right[is_similar]
                cell_roots = union_pairs(cell_roots, left, right)
                np.add.at(link_counts, start + left, copies[start + right])
                np.add.at(link_counts, start + right, copies[start + left])
            roots[start:end] = start + cell_roots
        columns = {
            "node": batch["node"],
            "neighbour": batch["node"].take(roots),
            "links": link_counts,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _find_candidate_groups(
    nodes: DataFrame, rule: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return each node that is in an unpruned candidate pair, with its candidate `group`."""
    band_keys = F.transform(
        F.sequence(F.lit(1), F.lit(rule.hashes), F.lit(rule.band_hashes)),
        lambda start: F.xxhash64(
            start, F.substring("signature", start, rule.band_hashes)
        ),
    )
    buckets = nodes.select("node", F.explode(band_keys).alias("group"))
    shared_buckets = scratch.save(with_tile_counts(buckets, F.lit(1), rule.tile_rows))
    members = shared_buckets.join(nodes.select("node", "signature"), "node")

    def find_edges(cells: DataFrame) -> DataFrame:
        return cells.mapInArrow(
            partial(_connect_candidates, rule), "node long, neighbour long"
        )

    components = find_connected_components(
        members, F.lit(1), rule.tile_rows, find_edges, scratch
    )
    return components.withColumnRenamed("part", "group")


def _text_weight(rule: SimilarityConfig) -> Column:
    return F.greatest("n_bytes", F.lit(math.ceil(rule.tile_bytes / rule.tile_rows)))


def _verified(cells: DataFrame, rule: SimilarityConfig) -> DataFrame:
    return cells.mapInArrow(
        partial(_verify_candidates, rule), "node long, neighbour long, links long"
    )


def _assign_clusters(
    members: DataFrame, rule: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Assign a cluster id (`class`) to each linked `node` in the candidate groups."""

    def find_edges(cells: DataFrame) -> DataFrame:
        return _verified(cells, rule).drop("links")

    components = find_connected_components(
        scratch.save(members), _text_weight(rule), rule.tile_bytes, find_edges, scratch
    )
    return components.withColumnRenamed("part", "class")


def _assign_clusters_with_link_counts(
    members: DataFrame, rule: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Like `_assign_clusters`, but also count each node's `links` to documents of other nodes."""
    verified_edges = scratch.save(_verified(replicate_to_cells(members), rule))
    contraction_passes = contract_components(verified_edges.drop("links"), scratch)
    link_counts = verified_edges.groupBy("node").agg(F.sum("links").alias("links"))
    return relabel_nodes(
        link_counts.withColumn("class", F.col("node")), "class", *contraction_passes
    )


def _cluster_documents(
    documents: DataFrame,
    rule: SimilarityConfig,
    scratch: Scratch,
    cluster_fn: Callable[[DataFrame, SimilarityConfig, Scratch], DataFrame],
) -> DataFrame:
    """Return each document's row key, `copies`, `class_size`, `leader` and `cluster_fn` columns."""
    texts = documents.select(*row_key(), text_or_empty().alias("text"))
    schema = "fingerprint binary, signature binary, n_bytes long"
    sketches = scratch.save(
        map_texts(texts, lambda: partial(_compute_sketches, rule), schema, ROW_KEY)
    )
    first_values = [
        F.first(name).alias(name) for name in (*ROW_KEY, "signature", "n_bytes")
    ]
    deduplicated = sketches.groupBy("fingerprint").agg(
        F.count("*").alias("copies"), *first_values
    )
    nodes = scratch.save(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    members = scratch.save(
        _find_candidate_groups(nodes, rule, scratch).join(
            nodes.drop("fingerprint"), "node"
        )
    )
    tiled = with_tile_counts(members, _text_weight(rule), rule.tile_bytes)
    with_text = texts.join(tiled.hint("shuffle_hash"), ROW_KEY)
    assignments = cluster_fn(
        with_text.drop(*ROW_KEY).dropDuplicates(["node"]), rule, scratch
    )

    clusters = nodes.select("node", "fingerprint", "copies").join(
        assignments, "node", "left"
    )
    clusters = clusters.withColumn("class", F.coalesce("class", "node"))
    rows = sketches.select(*ROW_KEY, "fingerprint").join(clusters, "fingerprint")
    rows = scratch.save(rows.drop("fingerprint", "node"))
    representatives = rows.groupBy("class").agg(
        F.min(F.struct(*ROW_KEY)).alias("leader"), F.count("*").alias("class_size")
    )
    return rows.join(prepare_for_skew_join(representatives), "class")


def jaccard_join(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link documents (`doc_id`, `text`) that meet the similarity threshold and cluster them.

    Matching ignores case, punctuation and whitespace. A text shorter than one shingle matches only
    texts with the same words, and a text with no words matches only exact duplicates; null is
    treated as empty. Every row counts as a document, so duplicate rows are linked to each other.
    Ids may be null or duplicated, other columns are ignored, and empty input gives an empty result.

    Returns:
        One row per document: `doc_id`; `class_id`, the smallest id in its cluster (connected
        component); `n_links`, the number of other documents that meet the threshold with it; and
        `class_size`, the number of documents in its cluster.
    """
    with Scratch(documents.sparkSession) as scratch:
        id_columns = doc_id_from_key("id_key").alias("doc_id"), doc_id_from_key(
            "leader.id_key"
        ).alias("class_id")
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        clustered = _cluster_documents(
            documents, rule, scratch, _assign_clusters_with_link_counts
        )
        return checkpointed(clustered.select(*id_columns, n_links, "class_size"))


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, one with the smallest `doc_id`, preserving all columns."""
    with Scratch(documents.sparkSession) as scratch:
        clustered = _cluster_documents(documents, rule, scratch, _assign_clusters)
        representatives = checkpointed(clustered.select("leader.*").distinct())
    row_struct = F.struct(*map(named, documents.columns)).alias("row")
    rows = documents.select(*row_key(), row_struct).dropDuplicates(ROW_KEY)
    return rows.join(representatives.hint("shuffle_hash"), ROW_KEY, "left_semi").select(
        "row.*"
    )
