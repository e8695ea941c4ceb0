"""Tests for the credit graph algorithms, checked against brute force on small graphs."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from marquee.network import centrality, contraction, groups, similarity
from marquee.operators import skew
from marquee.operators.credits import get_credit_links
from marquee.schema import MOVIE_CAST
from marquee.sources.scratch import Scratch
from tests.support import make_df, collect_rows


def make_cast_rows(movies: dict[int, set]) -> list[tuple]:
    """Build cast rows with two roles per person and one null-person role per movie."""
    return [
        (movie_id, cast_id, person_id)
        for movie_id, people in movies.items()
        for cast_id, person_id in enumerate([*people, *people, None])
    ]


def build_credit_links(spark, movies: dict[int, set]):
    return get_credit_links(make_df(spark, MOVIE_CAST, make_cast_rows(movies)))


def generate_random_movies(
    num_movies: int, num_people: int, max_cast_size: int
) -> dict[int, set]:
    rng = random.Random(num_movies)
    return {
        m: set(rng.sample(range(num_people), rng.randint(1, max_cast_size)))
        for m in range(num_movies)
    }


def bfs_distances(movies: dict[int, set], source: int) -> dict[int, int]:
    distances, frontier = {source: 0}, {source}
    while frontier:
        frontier = {
            p for people in movies.values() if people & frontier for p in people
        } - distances.keys()
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def test_connected_components_handle_long_chain_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(contraction, "_EDGES_PER_TASK", 1)
    person_ids = random.Random(0).sample(range(10**12, 10**13), 600)
    chain = {
        -person: {person, next_person}
        for person, next_person in zip(person_ids, person_ids[1:])
    }
    movies = generate_random_movies(120, 400, 3) | chain
    expected = {}
    for person in sorted(set().union(*movies.values())):
        if person not in expected:
            reachable = bfs_distances(movies, person)
            expected |= dict.fromkeys(reachable, (person, len(reachable)))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = collect_rows(
            groups.find_person_components(build_credit_links(spark, movies))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == sorted(
        (person, *component) for person, component in expected.items()
    )


def test_degrees_of_separation_start_from_most_credited_actor_with_lowest_id(
    spark, tables
):
    movies = {n: {n, n + 1} for n in range(7)} | {7: {5, 6, 7}, 8: {50, 51}}
    distances = bfs_distances(movies, 5)
    result_df = centrality.degrees_of_separation(
        spark, tables(movie_cast=make_cast_rows(movies))
    )
    assert collect_rows(result_df) == [
        (person, distances.get(person)) for person in [*range(8), 50, 51]
    ]


def test_chain_spanning_multiple_partitions_gets_one_component_label(
    spark, monkeypatch
):
    monkeypatch.setattr(contraction, "_EDGES_PER_TASK", 20)
    edges_df = (
        spark.range(60)
        .selectExpr("id AS node", "id + 1 AS neighbour")
        .repartition(4, "node")
    )
    with Scratch(spark) as scratch:
        label_mappings = contraction.contract_components(edges_df, scratch)
        labels_df = contraction.relabel_nodes(spark.range(61), "id", *label_mappings)
        assert len(label_mappings) > 1 and labels_df.distinct().count() == 1


def test_each_bfs_iteration_joins_fewer_links(spark, monkeypatch):
    row_counts = []

    class CountingScratch(Scratch):
        def save(self, df):
            row_counts.append((saved_df := super().save(df)).count())
            return saved_df

    monkeypatch.setattr(centrality, "Scratch", CountingScratch)
    links_df = build_credit_links(spark, {n: {n, n + 1} for n in range(3)})
    centrality.compute_shortest_distances(links_df, spark.range(1).toDF("person_id"))
    assert row_counts == [6, 5, 3, 1]


def test_pagerank_scores_are_within_one_percent_of_exact_solution(spark):
    movies = {
        m: cast | {0} if m % 2 else cast
        for m, cast in generate_random_movies(300, 500, 6).items()
    }
    people = sorted(set().union(*movies.values()))
    incidence = np.array(
        [[person in cast for cast in movies.values()] for person in people], float
    )
    transition = (incidence / incidence.sum(axis=0)) @ (
        incidence.T / incidence.sum(axis=1)
    )
    expected = np.linalg.solve(
        np.eye(len(people)) - 0.85 * transition, np.full(len(people), 0.15)
    )

    ids, counts, scores = zip(
        *collect_rows(centrality.compute_pagerank(build_credit_links(spark, movies)))
    )
    assert list(ids) == people and list(counts) == incidence.sum(axis=1).tolist()
    assert scores == pytest.approx(expected.tolist(), rel=0.01)
    assert np.mean(scores) == pytest.approx(1)


def test_extra_pagerank_iterations_do_not_read_or_write_links_or_people(
    spark, monkeypatch
):
    person_files, person_io_flags = set(), []

    class RecordingScratch(Scratch):
        def save(self, df):
            saved_df = super().save(df)
            if "person_id" in saved_df.columns:
                person_files.update(saved_df.inputFiles())
            files = {*df.inputFiles(), *saved_df.inputFiles()}
            person_io_flags.append(bool(files & person_files))
            return saved_df

    def record_person_io(tolerance: float) -> list[bool]:
        person_io_flags.clear()
        centrality.compute_pagerank(
            build_credit_links(spark, generate_random_movies(30, 60, 6)),
            tolerance=tolerance,
        )
        return list(person_io_flags)

    monkeypatch.setattr(centrality, "Scratch", RecordingScratch)
    loose_flags = record_person_io(0.5)
    strict_flags = record_person_io(0.05)
    assert len(strict_flags) > len(loose_flags) and sum(strict_flags) == sum(
        loose_flags
    )


def test_pagerank_continues_when_only_highest_degree_people_have_converged(
    spark, monkeypatch
):
    # Person 0 has about the average number of movies, so their initial score is within tolerance.
    movies = {0: {0, 1}, 1: {0, 1}, 2: {2, 3}, 3: {3, 4}}
    movies |= {6: set(range(10, 2_000)), 7: set(range(10, 2_000))}
    monkeypatch.setattr(centrality, "_WATCHED_PEOPLE", 1)
    actual = collect_rows(
        centrality.compute_pagerank(build_credit_links(spark, movies)),
        "person_id",
        "score",
    )
    leaf_score = 0.15 + 0.85 * 3 / 4
    expected = dict.fromkeys(set().union(*movies.values()), 1) | {
        2: leaf_score,
        3: 3 - 2 * leaf_score,
        4: leaf_score,
    }
    assert dict(actual) == pytest.approx(expected, rel=0.01)


def test_repeated_join_avoids_reshuffling_cached_rows_and_spreads_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    skewed_df = spark.range(6_000).selectExpr(
        "id", "nullif(if(id < 5000, 0, id % 50), 7) AS key"
    )
    summary_df = spark.range(80).selectExpr("id % 40 AS key").groupBy("key").count()
    with skew.repeated_join(skewed_df, "key") as join:
        joined_df = join(summary_df)
        assert collect_rows(joined_df) == collect_rows(
            skewed_df.join(summary_df, "key")
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]
        partition_sizes_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(size for _, size in collect_rows(partition_sizes_df)) < 1_500


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_similarity_join_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    movies = {
        m: people | {99} for m, people in generate_random_movies(250, 16, 13).items()
    }
    movies |= {
        300: set(range(100, 110)),
        301: set(range(100, 105)),
        302: set(range(105, 111)),
    }
    eligible = {movie: people for movie, people in movies.items() if len(people) >= 5}
    all_pairs = [
        (
            a,
            b,
            len(eligible[a] & eligible[b]),
            len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b]),
        )
        for a, b in combinations(sorted(eligible), 2)
    ]
    result_df = similarity.find_similar_movies(
        build_credit_links(spark, movies), threshold, least_people=5
    )
    assert collect_rows(result_df) == [
        pair for pair in all_pairs if pair[3] >= threshold
    ]


def generate_six_communities() -> dict[int, set]:
    rng = random.Random(3)
    return {
        100 * community
        + movie_index: {100 * community + member for member in rng.sample(range(25), 6)}
        for community in range(6)
        for movie_index in range(30)
    }


def test_chain_with_increasing_overlaps_merges_without_stalling_other_communities(
    spark,
):
    overlaps = [{1_000 * size + n for n in range(size)} for size in range(1, 402)]
    chain = {
        1_000 + movie: overlaps[movie] | overlaps[movie + 1] for movie in range(400)
    }
    result_df = groups.find_person_communities(
        build_credit_links(spark, generate_six_communities() | chain)
    )
    community_ids = [
        community_id
        for (community_id,) in collect_rows(result_df.select("community_id").distinct())
    ]
    assert [
        community_id // 100 for community_id in community_ids if community_id < 1_000
    ] == list(range(6))
    assert 5 < len(community_ids) - 6 < 50


def test_communities_are_detected_despite_shared_hub_node(spark):
    hub_id = 9_999
    movies = {
        m: cast if m % 100 % 3 else cast | {hub_id}
        for m, cast in generate_six_communities().items()
    }
    communities = defaultdict(set)
    rows = collect_rows(
        groups.find_person_communities(build_credit_links(spark, movies))
    )
    for person, community, _, _ in rows:
        communities[community].add(person)

    true_labels = sorted(
        sorted({p // 100 for p in people - {hub_id}}) for people in communities.values()
    )
    assert true_labels == [[label] for label in range(6)]
    for person, community, size, inside_share in rows:
        assert (community, size) == (
            min(communities[community]),
            len(communities[community]),
        )
        assert inside_share == pytest.approx(1 / 6 if person == hub_id else 1)


def test_chain_with_ascending_ids_splits_into_large_contiguous_communities(spark):
    links_df = build_credit_links(
        spark, {movie: {movie, movie + 1} for movie in range(1_000)}
    )
    rows = collect_rows(
        groups.find_person_communities(links_df), "person_id", "community_id"
    )
    num_boundaries = sum(row[1] != next_row[1] for row, next_row in zip(rows, rows[1:]))
    assert len(rows) == 1_001 and 10 < num_boundaries < 100


@pytest.mark.parametrize(
    "query",
    [
        groups.collaboration_components,
        groups.collaboration_communities,
        centrality.degrees_of_separation,
        centrality.person_influence,
    ],
)
def test_credits_with_null_person_id_return_no_rows(spark, tables, query):
    assert query(spark, tables(movie_cast=[(1, 1)])).count() == 0
