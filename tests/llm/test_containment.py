from __future__ import annotations

import pyarrow as pa
import pytest

from marquee.llm.containment import (
    ItemIndex,
    ContainmentConfig,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    prose,
    shingle_set,
    split_words,
)
from tests.support import sort_rows, collect_rows

ITEMS = [
    (n, prose(f"item {n}", size))
    for n, size in enumerate([5, 6, 9, 14, 20, 33, 60, 300])
]
EDGE_CASE_ITEMS = [
    (20, None),
    (21, ""),
    (22, "?!"),
    (23, "two words"),
    (None, ITEMS[3][1]),
    ITEMS[4],
]


def make_corpus() -> list[tuple[int | None, str | None]]:
    texts = [None, "", "?!", "Two words.", "just two words here", ITEMS[0][1]]
    texts.append(f"{prose('long', 200_000)} {ITEMS[1][1].upper()}, {prose('tail', 50)}")
    for n, item in ITEMS:
        for edits in range(5):
            texts.append(
                f"{prose((n, edits), 37 * edits)} {apply_random_edits(item, n, edits)} {prose(n, 90)}"
            )
    return [*enumerate(texts), (None, texts[7]), (12, texts[12])]


@pytest.mark.parametrize(
    "search", [ContainmentConfig(), ContainmentConfig(threshold=0.5, block_bytes=2000)]
)
def test_contamination_search_matches_brute_force(spark, search):
    ids, texts = zip(*make_corpus())
    docs_df = make_documents_df(spark, texts, ids)
    benchmark_df = spark.createDataFrame(
        ITEMS + EDGE_CASE_ITEMS, "item_id long, text string"
    )
    items = [
        (n, shingle_set(text))
        for n, text in set(ITEMS + EDGE_CASE_ITEMS)
        if split_words(text)
    ]
    widths = {len(shingle) for _, item in items for shingle in item}
    expected_matches, expected_clean = [], []
    for doc_id, text in zip(ids, texts):
        doc_shingles = set().union(*(shingle_set(text, width) for width in widths))
        scored_pairs = [
            (doc_id, n, len(item & doc_shingles) / len(item)) for n, item in items
        ]
        matches = [pair for pair in scored_pairs if pair[2] >= search.threshold]
        expected_matches += matches
        expected_clean += [] if matches else [(doc_id, text, "extra")]

    matches_df = find_contamination(docs_df, benchmark_df, search)
    assert collect_rows(matches_df, "doc_id", "item_id", "containment") == sort_rows(
        expected_matches
    )
    assert any(containment < 1 for _, _, containment in expected_matches)
    clean_df = decontaminate(docs_df, benchmark_df, search)
    assert clean_df.columns == docs_df.columns
    assert collect_rows(clean_df, "doc_id", "text", "matches") == sort_rows(
        expected_clean
    )


def find_item_ids(
    items: list[str], texts: list[str], config: ContainmentConfig
) -> list[list[int]]:
    index = ItemIndex(pa.table({"item_id": range(len(items)), "text": items}), config)
    (matches_per_text,) = index.matches(pa.array(texts))
    return [
        [match["item_id"] for match in matches]
        for matches in matches_per_text.to_pylist()
    ]


@pytest.mark.parametrize("miss_rate", [0.05, ContainmentConfig.miss_rate])
def test_miss_rate_bound_holds_for_scattered_shingles(miss_rate):
    items = [[f"w{n}x{position}" for position in range(19)] for n in range(1500)]
    texts = [
        " ".join(f"{' '.join(words[i : i + 5])} {prose((n, i), 40)}" for i in range(12))
        for n, words in enumerate(items)
    ]
    actual = find_item_ids(
        list(map(" ".join, items)), texts, ContainmentConfig(miss_rate=miss_rate)
    )
    assert sum(item_ids != [n] for n, item_ids in enumerate(actual)) <= miss_rate * len(
        items
    )


def test_handles_long_item_with_few_distinct_shingles():
    items = ["yes no " * 100_000, prose("item", 30)]
    texts = [f"{prose(1, 5000)} yes no yes no yes no", items[1], "yes no yes no yes"]
    assert find_item_ids(items, texts, ContainmentConfig()) == [[0], [1], []]


def test_finds_items_shorter_than_shingle_width_in_longer_texts():
    items = ["a b c d e", "a b c d", "b c d", "D, e", "c"]
    texts = [
        f"{prose(1, 500)} A b c d e. {prose(2, 500)}",
        "b c d",
        "e d c b a",
        "d x e",
        "d",
        "",
    ]
    assert find_item_ids(items, texts, ContainmentConfig()) == [
        [0, 1, 2, 3, 4],
        [2, 4],
        [4],
        [],
        [],
        [],
    ]


def test_handles_empty_inputs(spark):
    benchmark_df = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_contamination(make_documents_df(spark, []), benchmark_df).count() == 0
    assert (
        find_contamination(
            make_documents_df(spark, ["a"]), benchmark_df.limit(0)
        ).count()
        == 0
    )
    assert (
        decontaminate(make_documents_df(spark, ["a"]), benchmark_df.limit(0)).count()
        == 1
    )
