"""Group movies by iterative graph contraction.

Person-movie links are never expanded into pairs of people. Each person is assigned one of their
movies as an anchor (the `home` column), and each of their links becomes an edge from that anchor
to the linked movie. The graph therefore has no more edges than there are links. Each iteration
takes a few joins and aggregations and produces a much smaller graph for the next.

An iteration's *merge map* is a table that maps each merged `node` to its `target`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import max_by_key
from marquee.operators.skew import prepare_for_skew_join
from marquee.sources.scratch import Scratch

# Number of Arrow batches of edges that a task processes at once.
_BATCHES_PER_CHUNK = 100

# Larger partitions merge more nodes within a task, leaving less work for later iterations.
_EDGES_PER_TASK = 250_000

_SYMMETRIC_EDGES_EXPR = (
    "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
)


def relabel_nodes(df: DataFrame, column: str, *merge_maps: DataFrame) -> DataFrame:
    """Relabel the node ids in `column` by applying the merge maps in order."""
    for merge_map in merge_maps:
        lookup = merge_map.select(
            F.col("node").alias(column), F.col("target").alias("merged_into")
        )
        joined = df.join(lookup, column, "left")
        df = joined.withColumn(column, F.coalesce("merged_into", column)).select(
            *df.columns
        )
    return df


def _relabel_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    return relabel_nodes(
        relabel_nodes(edges, "node", merge_map), "neighbour", merge_map
    )


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the root of its connected component within each chunk of a partition.

    The root is the node with the lowest seeded hash, which is returned as `turn`.
    """

    # Nested so that they are pickled by value and executors do not need this package installed.
    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            yield find_roots(pd.concat(chunk))

    def find_roots(pdf: pd.DataFrame) -> pd.DataFrame:
        hashes, first_indices, endpoints = np.unique(
            pdf[["node_turn", "neighbour_turn"]].to_numpy(),
            return_index=True,
            return_inverse=True,
        )
        nodes = pdf[["node", "neighbour"]].to_numpy().ravel()[first_indices]
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(nodes))
        # Union-find: point each edge's higher endpoint at the lower one, then compress paths.
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        return pd.DataFrame(
            {"node": nodes, "target": nodes[parent], "turn": hashes[parent]}
        )

    # For a given seed this hash is a permutation of 64-bit values, so node hashes never collide.
    hash_columns = {
        f"{endpoint}_turn": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "neighbour")
    }
    return edges.withColumns(hash_columns).mapInPandas(
        process_partition, "node bigint, target bigint, turn bigint"
    )


def contract_components(edges: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Return merge maps that contract each connected component of `node`-`neighbour` edges.

    Each node merges into the lowest-hash node that any task found connected to it, which covers
    all its neighbours. Reseeding the hash in every iteration removes a constant fraction of the
    nodes in expectation, so even a long chain needs only O(log n) iterations (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    merge_maps: list[DataFrame] = []
    edges = scratch.save(edges.where("node != neighbour").distinct())
    while num_partitions := -(-edges.count() // _EDGES_PER_TASK):
        local_merges = _find_local_components(
            edges.coalesce(num_partitions), len(merge_maps)
        ).where("node != target")
        merge_map = local_merges.groupBy("node").agg(
            F.min_by("target", "turn").alias("target")
        )
        merge_maps.append(scratch.save(merge_map.coalesce(num_partitions)))
        remaining_edges = (
            _relabel_edges(edges, merge_maps[-1]).where("node != neighbour").distinct()
        )
        edges = scratch.save(remaining_edges.coalesce(num_partitions))
    return merge_maps


def _propose_merges(edges: DataFrame, total_weight: int) -> DataFrame:
    """Propose merging each node into its neighbour with the best modularity gain, if it is larger.

    A high-degree node gains little from any single edge, so hubs do not absorb the whole graph.
    """
    degrees = prepare_for_skew_join(
        edges.groupBy("node").agg(F.sum("weight").cast("double").alias("size"))
    )
    external_edges = edges.where("node != neighbour").withColumnRenamed(
        "neighbour", "target"
    )
    with_degrees = external_edges.join(degrees, "node").join(
        degrees.toDF("target", "target_size"), "target"
    )
    gain = F.col("weight") - F.col("size") * F.col("target_size") / total_weight
    # Break ties by hash. With ids, all nodes in a chain would point the same way and not pair up.
    node_rank = F.struct("size", F.xxhash64("node"))
    target_rank = F.struct(F.col("target_size").alias("size"), F.xxhash64("target"))
    best_edges = max_by_key(with_degrees.where(gain > 0), ["node"], gain, target_rank)
    return best_edges.where(target_rank > node_rank).select("node", "target")


def _resolve_merge_conflicts(proposals: DataFrame, seed: int) -> DataFrame:
    """Select a subset of merge proposals in which no target is itself merged.

    If a node is both a source and a target, the proposal whose target has more incoming proposals
    wins. Ties are broken by a per-iteration hash, so a third of a chain's proposals are accepted.
    """
    priority = F.struct(F.count("*"), F.xxhash64(F.lit(seed), "target")).alias("appeal")
    priorities = prepare_for_skew_join(proposals.groupBy("target").agg(priority))
    with_priority = proposals.join(priorities, "target")
    outgoing = with_priority.select(
        F.col("node").alias("target"), F.col("appeal").alias("onward")
    )
    with_conflicts = with_priority.join(outgoing, "target", "left").join(
        priorities.toDF("node", "own"), "node", "left"
    )
    return with_conflicts.where("appeal = greatest(appeal, onward, own)").select(
        "node", "target"
    )


def contract_communities(edges: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Return merge maps that contract communities until no merge increases modularity."""

    def sum_edge_weights(df: DataFrame) -> DataFrame:
        return scratch.save(
            df.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
        )

    edges = sum_edge_weights(edges.selectExpr(_SYMMETRIC_EDGES_EXPR, "1 AS weight"))
    (total_weight,) = edges.agg(F.coalesce(F.sum("weight"), F.lit(1))).first()
    merge_maps: list[DataFrame] = []
    while not (
        proposals := scratch.save(_propose_merges(edges, total_weight))
    ).isEmpty():
        merge_maps.append(
            scratch.save(_resolve_merge_conflicts(proposals, seed=len(merge_maps)))
        )
        edges = sum_edge_weights(_relabel_edges(edges, merge_maps[-1]))
    return merge_maps


def build_movie_graph(
    links: DataFrame, anchors: DataFrame, person_col: str
) -> DataFrame:
    """Build one edge per link, from the person's anchor movie (`home`) to the linked movie."""
    return links.join(prepare_for_skew_join(anchors), person_col).selectExpr(
        "home AS node", "movie_id AS neighbour"
    )


def _refine_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Reassign each `node` to the cluster (`circle`) that most of its edges lead to.

    This label propagation step is needed because contraction never undoes a merge.
    """
    symmetric_edges = edges.where("node != neighbour").selectExpr(_SYMMETRIC_EDGES_EXPR)
    neighbour_clusters = symmetric_edges.join(
        clusters.toDF("neighbour", "circle"), "neighbour"
    )
    # The node's current cluster gets half an edge's vote to break ties.
    votes = neighbour_clusters.selectExpr("node", "circle", "2 AS votes").union(
        clusters.selectExpr("*", "1")
    )
    vote_totals = votes.groupBy("node", "circle").agg(F.sum("votes").alias("votes"))
    return max_by_key(vote_totals, ["node"], "votes", "circle").select("node", "circle")


def cluster_movies(links: DataFrame, person_col: str, scratch: Scratch) -> DataFrame:
    """Return each linked movie's person count (`people`) and cluster id (`circle`)."""
    movie_sizes = scratch.save(
        links.groupBy("movie_id").agg(F.count("*").alias("people"))
    )
    # A person's movie with the fewest people is the strongest signal of their community.
    smallest_movie = F.min(F.struct("people", "movie_id"))["movie_id"].alias("home")
    anchors = (
        links.join(movie_sizes, "movie_id").groupBy(person_col).agg(smallest_movie)
    )
    edges = scratch.save(build_movie_graph(links, anchors, person_col))
    singletons = movie_sizes.selectExpr("movie_id AS node", "movie_id AS circle")
    clusters = scratch.save(
        relabel_nodes(singletons, "circle", *contract_communities(edges, scratch))
    )
    return movie_sizes.join(
        _refine_clusters(clusters, edges).toDF("movie_id", "circle"), "movie_id"
    )
