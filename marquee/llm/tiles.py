"""Pairwise comparison within groups, partitioned into tasks of bounded size.

Each group is hash-partitioned into *tiles* according to its total weight. Every pair of tiles,
including a tile with itself, forms one *cell*, so each pair of members belongs to exactly one cell.
Pairs are generated in bounded batches inside the cell's task and are never materialised as rows.

When only connected components are needed, most cells of a densely connected group are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    pieces,
    concat_ranges,
)
from marquee.network.contraction import contract_components, relabel_nodes
from marquee.operators.skew import prepare_for_skew_join
from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import Scratch

CELL_KEY = ["group", "low", "high"]

_PAIR_BATCH_SIZE = 1 << 16


def _tile_count(total_weight: Column, member_count: Column, capacity: int) -> Column:
    return F.least(F.ceil(total_weight / capacity), member_count).cast("int")


def with_tile_counts(members: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Add each `group`'s tile count as `tiles`, dropping groups with only one member.

    Args:
        weight: The amount of tile capacity a member uses. Must be an integer so that sums are
            deterministic across task retries.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("members"), F.sum(weight).alias("load")
    )
    num_tiles = _tile_count(F.col("load"), F.col("members"), capacity).alias("tiles")
    tile_counts = group_sizes.filter("members > 1").select("group", num_tiles)
    return members.join(
        prepare_for_skew_join(tile_counts).hint("shuffle_hash"), "group"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    return members.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))


def _replicate_to_leading_cells(tiled: DataFrame, num_leading: Column) -> DataFrame:
    """Replicate rows to the cells that pair a group's first `num_leading` tiles with every tile."""
    num_partners = F.when(F.col("tile") < num_leading, F.col("tiles")).otherwise(
        num_leading
    )
    replicated = tiled.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    cell_columns = {
        "low": F.least("tile", "other"),
        "high": F.greatest("tile", "other"),
    }
    cells = replicated.withColumns(cell_columns).drop("other", "tiles")
    # An explicit partition count stops Spark from coalescing these small-input partitions.
    partitioned = cells.repartition(
        get_shuffle_partitions(tiled.sparkSession), *CELL_KEY
    )
    return partitioned.sortWithinPartitions(*CELL_KEY, "tile", "node")


def replicate_to_cells(members: DataFrame) -> DataFrame:
    """Replicate each `node` to every cell of its `tile`, keeping each cell's rows contiguous."""
    return _replicate_to_leading_cells(_assign_tiles(members), F.col("tiles"))


def _retile_unmerged_groups(members: DataFrame, capacity: int) -> DataFrame:
    """Retile multi-component groups, putting all but the heaviest `part` in the leading tiles."""
    load, size = F.col("load"), F.col("size")
    component_stats = members.groupBy("group", "part").agg(
        F.sum("weight").alias("load"), F.count("*").alias("size")
    )
    group_stats = component_stats.groupBy("group").agg(
        F.max(F.struct(load, size, "part")).alias("main"),
        F.sum(load).alias("load"),
        F.sum(size).alias("size"),
    )
    main_load = F.col("main.load")
    main_size = F.col("main.size")
    unmerged_groups = group_stats.filter(size > main_size).select(
        "group",
        F.col("main.part").alias("main_part"),
        _tile_count(load - main_load, size - main_size, capacity).alias("leading"),
        _tile_count(main_load, main_size, capacity).alias("trailing"),
    )
    node_hash = F.xxhash64("group", "node")
    leading = F.col("leading")
    trailing = F.col("trailing")
    is_outside_main = F.col("part") != F.col("main_part")
    tile = F.when(is_outside_main, F.pmod(node_hash, leading)).otherwise(
        leading + F.pmod(node_hash, trailing)
    )
    return members.join(prepare_for_skew_join(unmerged_groups), "group").select(
        "group",
        "node",
        "leading",
        tile.alias("tile"),
        (leading + trailing).alias("tiles"),
    )


def find_connected_components(
    members: DataFrame,
    weight: Column,
    capacity: int,
    compare: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Return each `node` linked to a member of one of its groups, with its component as `part`.

    The first pass compares all members of a group with its first tile, which connects most of a
    dense group in linear time. Pairs within the main component can then be skipped, so the second
    pass only compares members outside it with the rest. The result matches an all-pairs comparison.

    Args:
        members: The output of `with_tile_counts` for the same weight and capacity. It is read
            more than once.
        compare: Maps cells to edges (`node`, `neighbour`) that span each cell's components.
    """

    def label_components(edges: DataFrame) -> DataFrame:
        nodes = edges.select(
            F.explode(F.array("node", "neighbour")).alias("node")
        ).distinct()
        passes = contract_components(edges, scratch)
        return scratch.save(
            relabel_nodes(nodes.withColumn("part", F.col("node")), "part", *passes)
        )

    tiled = _assign_tiles(members)
    edges = scratch.save(compare(_replicate_to_leading_cells(tiled, F.lit(1))))
    components = label_components(edges)
    remaining = tiled.filter("tile > 0").drop("tile", "tiles")
    weighted = remaining.select("group", "node", weight.alias("weight")).join(
        components, "node", "left"
    )
    weighted = scratch.save(weighted.withColumn("part", F.coalesce("part", "node")))
    retiled = scratch.save(_retile_unmerged_groups(weighted, capacity))
    if retiled.isEmpty():
        return components
    cells = _replicate_to_leading_cells(
        remaining.join(retiled, ["group", "node"]), F.col("leading")
    )
    return label_components(edges.union(scratch.save(compare(cells))))


def iter_cell_pairs(
    cells: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare in a batch of complete cells, in ascending order."""
    tile, low, high = (cells[name].to_numpy() for name in ("tile", "low", "high"))
    cell_indices = offsets_to_parent_indices(offsets)
    rows = np.arange(len(cells))
    high_tile_starts = offsets[:-1] + np.add.reduceat(
        tile == low, offsets[:-1], dtype=np.int64
    )
    first_partner = np.where(low == high, rows + 1, high_tile_starts[cell_indices])
    pair_counts = np.where(tile == low, offsets[cell_indices + 1] - first_partner, 0)
    for start, end in pieces(sizes_to_offsets(pair_counts), _PAIR_BATCH_SIZE):
        chunk = slice(start, end)
        yield np.repeat(rows[chunk], pair_counts[chunk]), concat_ranges(
            first_partner[chunk], pair_counts[chunk]
        )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs into a union-find forest and return each row's lowest connected row index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
