from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from marquee.llm.jaccard import (
    BayesianPruner,
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.corpus import make_documents_df, apply_random_edits, prose, shingle_set
from tests.support import sort_rows, collect_rows


def make_corpus() -> list[tuple[int | None, str | None]]:
    base = prose("base", 200)
    long_text = prose("long", 60_000)
    footer = prose("footer", 40)
    texts = [
        None,
        "",
        "?!",
        "?!",
        "!?",
        "Two words",
        "two, WORDS",
        long_text,
        apply_random_edits(long_text, 0, 50),
    ]
    texts += [apply_random_edits(base, n, n % 7) for n in range(90)]
    texts += [f"{prose(n, 5 + n)} {footer}" for n in range(30)]
    chain = prose("chain", 150)
    for n in range(25):
        texts.append(chain := apply_random_edits(chain, n, 2))
    return [
        *enumerate(texts),
        (None, base),
        (None, "no id at all"),
        (4, "!?"),
        (4, "another text"),
    ]


def brute_force_clusters(rows) -> list[tuple]:
    shingles = [shingle_set(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared / (len(shingles[a]) + len(shingles[b]) - n_shared) >= 0.8:
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[n][0] for n in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sort_rows(
        zip((doc_id for doc_id, _ in rows), cluster_ids, degrees, map(len, clusters))
    )


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(), SimilarityConfig(tile_rows=9, tile_bytes=8000)]
)
def test_jaccard_join_matches_brute_force(spark, rule):
    ids, texts = zip(*make_corpus())
    result_df = jaccard_join(make_documents_df(spark, texts, ids), rule)
    assert collect_rows(result_df) == brute_force_clusters(make_corpus())


def test_deduplication_keeps_one_row_per_cluster(spark):
    base = prose(1, 200)
    texts = [
        base,
        base,
        apply_random_edits(base, 1, 1),
        prose(2, 50),
        None,
        "",
        "alone",
    ]
    docs_df = make_documents_df(spark, texts, [3, 3, 9, 3, 5, 6, None])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, base), (3, texts[3]), (5, None), (None, "alone")]
    assert collect_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_deduplication_across_tiles_matches_brute_force(spark):
    texts = [text for _, text in make_corpus()]
    config = SimilarityConfig(tile_rows=9, tile_bytes=8000)
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, texts), config)
    expected = {
        (cluster_id,)
        for _, cluster_id, _, _ in brute_force_clusters(list(enumerate(texts)))
    }
    assert collect_rows(deduplicated_df, "doc_id") == sorted(expected)


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(make_documents_df(spark, [])).count() == 0
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("similarity, survivors", [(0.8, 2000), (0.4, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, survivors
):
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    left, noise = rng.integers(0, 256, (2, 2000, config.hashes))
    right = np.where(rng.random(left.shape) < similarity, left, noise)
    pairs = np.arange(2000), np.arange(2000, 4000)
    assert (
        len(BayesianPruner(config).survivors(np.vstack((left, right)), *pairs)[0])
        == survivors
    )


def test_min_matches_is_where_posterior_crosses_tolerance():
    config = SimilarityConfig()
    rates = np.linspace(0, 1, 200_001)

    def posterior(matches: int) -> float:
        density = rates**matches * (1 - rates) ** (64 - matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    min_matches = config.fewest_matches(64)
    assert posterior(min_matches - 1) < config.tolerance <= posterior(min_matches)
