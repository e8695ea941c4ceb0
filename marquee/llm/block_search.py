"""Exact top-k inner product search with block-max pruning.

Each dimension is treated as two terms, one per sign. For every block of neighbouring vectors, the
index stores the maximum weight of each term and a forward index of the vectors themselves. A query
uses the term maxima to compute an upper bound for each block, scores blocks in descending order of
that bound, and stops when the bound falls below its k-th score (Mallia, Suel and Tonellotto,
"Faster learned sparse retrieval with block-max pruning", 2024).

Vectors are partitioned into shards and queries into batches, both of bounded size. Each (shard,
batch) pair is processed in one task, so nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import sizes_to_offsets, list_array
from marquee.operators.ranking import top_n_per_group
from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import checkpointed

_INDEX_SCHEMA = "shard int, ids array<long>, maxima array<long>, minima array<long>, forward array<long>"
_QUERY_CHUNK_SIZE = 128
_SENTINEL_SCORE = -(2**63) + 1


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantised to a `vector` of floor(scale * x).

    Drops rows with a null id or vector, a null or non-finite component, or a norm so large that
    inner products could overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _to_padded_matrix(lists: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert integer lists to matrix rows, truncated or zero-padded to a common width."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(sizes.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _split_into_blocks(
    vectors: np.ndarray, rows: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect the rows into blocks of at most `block_size`.

    Splitting along the highest-variance dimension keeps the score bounds tight.
    """
    if len(rows) <= block_size:
        yield rows
        return
    sorted_rows = rows[
        np.argsort(vectors[rows, vectors[rows].var(axis=0).argmax()], kind="stable")
    ]
    for half in np.split(
        sorted_rows, [math.ceil(len(rows) / block_size / 2) * block_size]
    ):
        yield from _split_into_blocks(vectors, half, block_size)


def build_index(
    vectors: DataFrame, block_rows: int = 64, shard_rows: int = 1 << 15
) -> DataFrame:
    """Build the block index, one row per block, over all rows of `vec_id` and integer `vector`."""

    def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
        return list_array(
            np.concatenate(arrays), sizes_to_offsets(list(map(len, arrays)))
        )

    def index_shard(rows: pa.Table) -> pa.Table:
        matrix = _to_padded_matrix(rows["vector"])
        ids = rows["vec_id"].to_numpy()
        blocks = list(_split_into_blocks(matrix, np.argsort(ids), block_rows))
        columns = {
            "shard": rows["shard"][: len(blocks)],
            "ids": to_list_array([ids[block] for block in blocks]),
            "maxima": to_list_array([matrix[block].max(axis=0) for block in blocks]),
            "minima": to_list_array([matrix[block].min(axis=0) for block in blocks]),
            "forward": to_list_array([matrix[block].ravel() for block in blocks]),
        }
        return pa.table(columns)

    # Assign row ids and checkpoint first, so that sharding is even and stable despite duplicates.
    numbered_df = checkpointed(
        vectors.withColumn("row", F.monotonically_increasing_id())
    )
    num_shards = max(math.ceil(numbered_df.count() / shard_rows), 1)
    sharded_df = numbered_df.withColumn(
        "shard", F.pmod(F.hash("row"), F.lit(num_shards))
    ).drop("row")
    return checkpointed(
        sharded_df.groupBy("shard").applyInArrow(index_shard, _INDEX_SCHEMA)
    )


class Shard:
    """A searchable in-memory index of one shard's blocks."""

    def __init__(self, blocks: pa.Table):
        self._ids = _to_padded_matrix(blocks["ids"])
        sizes = blocks["ids"].combine_chunks().value_lengths().to_numpy()
        self._filled = np.arange(self._ids.shape[1]) < sizes[:, None]
        maxima = _to_padded_matrix(blocks["maxima"])
        minima = _to_padded_matrix(blocks["minima"])
        self._term_maxima = np.hstack((maxima, -minima)).T.astype(np.float64)
        self._forward = _to_padded_matrix(blocks["forward"]).reshape(
            *self._ids.shape, -1
        )
        self.width = maxima.shape[1]
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query row, vector id and score of each query's top k, excluding its own id."""
        terms = np.hstack((queries.clip(min=0), (-queries).clip(min=0))).astype(
            np.float64
        )
        # The second product is a margin that covers floating-point error in the first.
        upper_bounds = terms @ self._term_maxima + 1e-9 * (
            terms @ np.abs(self._term_maxima)
        )
        scores = np.full((len(queries), k), _SENTINEL_SCORE)
        ids = np.zeros_like(scores)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-upper_bounds, axis=1).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                upper_bounds[active, next_blocks[active]] >= scores[active, -1]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            block_scores = np.einsum(
                "qrd,qd->qr", self._forward[blocks], queries[active]
            )
            block_scores[
                ~self._filled[blocks] | (self._ids[blocks] == query_ids[active, None])
            ] = _SENTINEL_SCORE
            can_improve = block_scores.max(axis=1) >= scores[active, -1]
            rows = active[can_improve]
            all_scores = np.hstack((scores[rows], block_scores[can_improve]))
            all_ids = np.hstack((ids[rows], self._ids[blocks[can_improve]]))
            top_k = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)
            ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)
        is_valid = scores != _SENTINEL_SCORE
        return np.nonzero(is_valid)[0], ids[is_valid], scores[is_valid]


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, batch_queries: int = 1 << 15
) -> DataFrame:
    """Return the top k indexed vectors by inner product for each query (`vec_id`, `vector`).

    Ties go to the smaller id, and vectors with the query's own id are skipped. Shorter vectors are
    treated as zero-padded. Duplicate rows in the index are all candidates. Queries are
    deduplicated, and different queries that share an id are ranked separately. If either input is
    empty, the result is empty.

    Returns:
        `query_id`, `rank` (1-based), `vec_id` and `score`.
    """

    def search_shard(blocks: pa.Table, query_batch: pa.Table) -> pa.Table:
        results = [np.zeros((4, 0), np.int64)]
        if len(blocks) and len(query_batch):
            shard = Shard(blocks)
            vectors = _to_padded_matrix(query_batch["vector"], shard.width)
            query_ids = query_batch["query_id"].to_numpy()
            query_keys = query_batch["query_key"].to_numpy()
            for start in range(0, len(query_batch), _QUERY_CHUNK_SIZE):
                chunk = slice(start, start + _QUERY_CHUNK_SIZE)
                rows, ids, scores = shard.search(query_ids[chunk], vectors[chunk], k)
                results.append(
                    np.stack(
                        (query_ids[chunk][rows], query_keys[chunk][rows], ids, scores)
                    )
                )
        return pa.table(
            list(np.hstack(results)), ["query_id", "query_key", "vec_id", "score"]
        )

    query_key = F.xxhash64("vector").alias("query_key")
    keyed_queries = queries.select(
        F.col("vec_id").alias("query_id"), query_key, "vector"
    )
    keyed_queries = checkpointed(keyed_queries.distinct())
    num_batches = max(math.ceil(keyed_queries.count() / batch_queries), 1)
    (max_shard,) = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()
    keyed_queries = keyed_queries.withColumn(
        "batch", F.pmod(F.hash("query_id", "query_key"), F.lit(num_batches))
    )
    replicated_dfs = (
        index.withColumn(
            "batch", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
        ),
        keyed_queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(max_shard)))
        ),
    )
    num_partitions = get_shuffle_partitions(index.sparkSession)
    group_keys = ("shard", "batch")
    blocks, keyed_queries = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in replicated_dfs
    )
    schema = "query_id long, query_key long, vec_id long, score long"
    candidates_df = blocks.cogroup(keyed_queries).applyInArrow(search_shard, schema)
    top_k_df = top_n_per_group(
        candidates_df, ["query_id", "query_key"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
