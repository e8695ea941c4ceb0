from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marquee.llm.batches import align_batches_to_groups
from marquee.llm.tiles import (
    CELL_KEY,
    find_connected_components,
    union_pairs,
    iter_cell_pairs,
    with_tile_counts,
)
from marquee.sources.scratch import Scratch

TILE_ROWS = 20


def find_components(spark, n_nodes: int, has_edge) -> tuple[set[frozenset], int]:
    """Return the connected components of one group of `n_nodes` nodes, and the comparison count."""
    pair_counts = []

    def compare_cells(cells_df):
        roots = np.arange(n_nodes)
        for batch, offsets in align_batches_to_groups(
            cells_df.toArrow().to_batches(), CELL_KEY
        ):
            for pairs in iter_cell_pairs(batch, offsets):
                left, right = (batch["node"].to_numpy()[indices] for indices in pairs)
                edge_mask = has_edge(np.minimum(left, right), np.maximum(left, right))
                roots = union_pairs(roots, left[edge_mask], right[edge_mask])
                pair_counts.append(len(left))
        edges = pa.table({"node": np.arange(n_nodes), "neighbour": roots})
        return spark.createDataFrame(edges).filter("node != neighbour")

    nodes_df = spark.range(n_nodes).selectExpr("id AS node", "7L AS group")
    with Scratch(spark) as scratch:
        members_df = with_tile_counts(nodes_df, F.lit(1), TILE_ROWS)
        components_df = find_connected_components(
            members_df, F.lit(1), TILE_ROWS, compare_cells, scratch
        )
        rows = components_df.groupBy("part").agg(F.collect_list("node")).collect()
    return {frozenset(nodes) for _, nodes in rows}, sum(pair_counts)


def test_fully_connected_group_needs_linear_number_of_comparisons(spark):
    components, n_comparisons = find_components(
        spark, 3000, lambda low, high: low < high
    )
    assert components == {frozenset(range(3000))}
    assert n_comparisons < 2 * TILE_ROWS * 3000


def test_connects_nodes_with_a_single_edge(spark):
    def has_edge(low, high):
        is_leaf_edge = (low < 10) & (high == low + 2000)
        is_isolated_pair = (low >= 2010) & (low < 2020) & (high == low + 10)
        return (high < 2000) | is_leaf_edge | is_isolated_pair

    components, n_comparisons = find_components(spark, 2040, has_edge)
    assert components == {
        frozenset(range(2010)),
        *(frozenset((n, n + 10)) for n in range(2010, 2020)),
    }
    assert n_comparisons < (2 * TILE_ROWS + 40) * 2040
