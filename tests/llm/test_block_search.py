from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from marquee.llm.block_search import (
    Shard,
    build_index,
    quantise_embeddings,
    search_index,
)
from marquee.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.support import assert_same_table, get_data_dir, sort_rows, collect_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def test_nearest_embeddings_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.001")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    assert assert_same_table(
        nearest_embeddings(spark, data_dir), connection, NEAREST_EMBEDDINGS_SQL
    )


@pytest.mark.parametrize("count", [0, 4, 300])
def test_sharded_search_with_ties_matches_brute_force(spark, count):
    rows = list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (count, 4)).tolist())
    )
    rows += (
        [*rows[:2], (-7, []), (-14, [0, 0]), (-21, [1, 1, 1, 1, 2**30])]
        if count
        else []
    )
    expected = []
    for query_id, query in dict(row for row in rows if row[0] % 7 == 0).items():
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        expected += [
            (query_id, rank, n, -s)
            for rank, (s, n) in enumerate(sorted(scored)[:10], 1)
        ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    index = build_index(vectors_df, block_rows=8, shard_rows=70)
    result_df = search_index(
        index, vectors_df.filter("vec_id % 7 = 0"), batch_queries=16
    )
    assert collect_rows(result_df) == sort_rows(expected)


def test_search_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (20, 16))
    matrix = centroids.repeat(64, axis=0) + rng.integers(-9, 9, (1280, 16))
    blocks = build_index(
        spark.createDataFrame(enumerate(matrix.tolist()), VECTOR_SCHEMA), 16
    ).toArrow()
    shard = Shard(blocks)
    _, _, scores = shard.search(np.full(20, -1), centroids, 10)
    assert (
        scores.reshape(20, 10).tolist()
        == (-np.sort(-centroids @ matrix.T))[:, :10].tolist()
    )
    assert shard.blocks_scored < 20 * len(blocks) / 3


def test_quantisation_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    rows += [(None, [1.0]), (6, []), (7, [1e30])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    quantised_df = quantise_embeddings(embeddings_df.selectExpr("*", "0 AS vector"))
    assert collect_rows(quantised_df) == [(1, [512, -1]), (6, [])]
