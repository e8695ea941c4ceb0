from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from marquee.llm.queries import repeat_removal_digests
from marquee.llm.repeats import remove_repeats, find_repeat_groups
from marquee.llm.suffixes import (
    split_by_anchor,
    find_maximal_repeats,
    iter_lcp_intervals,
)
from tests.llm.corpus import make_documents_df, apply_random_edits, prose, split_words
from tests.support import sort_rows, collect_rows


def compute_repeated_byte_masks(
    texts: list[bytes], window_size: int
) -> list[np.ndarray]:
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                mask[i : i + window_size] = True
    return masks


def test_lcp_intervals_for_small_input():
    actual = iter_lcp_intervals([b"aab", b"aac", b"ab", b"b", b"b"])
    assert list(actual) == [(2, 1, 0, 2), (1, 0, 0, 3), (1, 0, 3, 5), (0, -1, 0, 5)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=60).map(str.encode), min_size=1), st.integers(1, 12)
)
def test_maximal_repeats_cover_exactly_the_repeated_windows(texts, size):
    joined = b"".join(texts)
    offsets = sizes_to_offsets(list(map(len, texts)))
    anchor_bytes = size // 4 or 1
    *positions, counts = split_by_anchor(
        np.frombuffer(joined, np.uint8), offsets, size, anchor_bytes
    )
    partitions = defaultdict(list)
    covered = np.zeros(len(joined), bool)
    for start, anchor, end, text_index in zip(
        *positions, offsets_to_parent_indices(sizes_to_offsets(counts))
    ):
        assert offsets[text_index] <= start and end <= offsets[text_index + 1]
        partition = partitions[joined[anchor : anchor + anchor_bytes]]
        partition.append((joined[start:end], anchor - start, anchor))
    for partition in partitions.values():
        contexts, anchor_offsets, anchors = zip(*partition)
        for members, before, after in find_maximal_repeats(
            contexts, anchor_offsets, size
        ):
            spans = [slice(anchors[n] - before, anchors[n] + after) for n in members]
            assert len({joined[span] for span in spans}) == 1
            for span in spans:
                covered[span] = True
    assert (
        covered.tolist()
        == np.concatenate(compute_repeated_byte_masks(texts, size)).tolist()
    )


@pytest.mark.parametrize("part_contexts", [20_000, 5])
def test_repeat_removal_matches_brute_force(spark, part_contexts):
    base = prose("base", 400)
    ascii_text = prose("plain", 300).encode("ascii", "ignore").decode()
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 400,
        "b" * 401,
        "é" * 3000,
        prose(0, 90) * 2,
    ]
    texts += [f"{marker}{ascii_text[:399]}{marker}" for marker in "12"]
    texts += [f"{marker}{ascii_text[-400:]}{marker}" for marker in "34"]
    texts += [
        f"{prose(n, 3 * n)} {apply_random_edits(base, n, n % 6)}" for n in range(30)
    ]
    texts += [f"{prose('long', 30_000)} {base}", prose("twice", 100)]
    rows = [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (None, base),
        (2, prose("other", 100)),
    ]
    ids, texts = zip(*rows)
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            len(text),
            sum(is_repeated for is_repeated, _ in groupby(mask)),
            bytes(compress(text, ~mask)),
        )
        for doc_id, text, mask in zip(
            ids, encoded_texts, compute_repeated_byte_masks(encoded_texts, 400)
        )
    ]
    result_df = remove_repeats(
        make_documents_df(spark, texts, ids), part_contexts=part_contexts
    )
    summary_df = result_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")
    assert collect_rows(summary_df) == sort_rows(expected)


def test_repeat_group_contains_all_occurrences_of_a_maximal_repeat(spark):
    passage = prose("passage", 500)
    other = prose("other", 100)
    size = len(passage.encode())
    other_size = len(other.encode())
    texts = [
        f"1{passage}1",
        f"22{passage}2{passage}",
        passage,
        f"3{other}3",
        f"4{other}4",
        None,
    ]
    groups = defaultdict(list)
    for group_id, *occurrence in collect_rows(
        find_repeat_groups(make_documents_df(spark, texts))
    ):
        groups[group_id].append(tuple(occurrence))
    starts = [(0, 1), (1, 2), (1, size + 3), (2, 0)]
    assert [
        (4, doc_id, start, start + size) for doc_id, start in starts
    ] in groups.values()
    assert [(2, 3, 1, other_size + 1), (2, 4, 1, other_size + 1)] in groups.values()
    for occurrences in groups.values():
        (repeat,) = {texts[n].encode()[start:end] for _, n, start, end in occurrences}
        assert len(occurrences) == sum(
            text.encode().count(repeat) for text in texts[:-1]
        )


def test_empty_input_returns_no_repeats(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_removes_entire_periodic_run_when_a_window_repeats(spark):
    units = [
        "-",
        "ab",
        "=+*",
        prose("unit", 9)[:37].encode("ascii", "replace").decode(),
    ]
    texts, expected = [], []
    for n, (unit, extra) in enumerate(
        (u, e) for u in units for e in (-1, 0, 1, 399, 400, 2001)
    ):
        # Give each run a unique character so that it cannot match any other run.
        period = chr(65 + n) + unit[1:]
        size = 400 + len(period) + extra
        texts.append(f"<{(period * size)[:size]}>")
        expected.append((n, b"<>" if extra >= 0 else texts[-1].encode()))
    texts.append(f"<{'~' * 1_000_000}>")
    expected.append((len(expected), b"<>"))
    assert (
        collect_rows(remove_repeats(make_documents_df(spark, texts)), "doc_id", "kept")
        == expected
    )


def test_repeated_passage_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    short_text, long_text = (
        " ".join(f"{stem}{n}" for n in range(60)) for stem in ("w", "lengthy")
    )
    assert len(short_text) < 400 <= len(long_text)
    texts = [
        f"one {short_text} two",
        f"three {short_text} four",
        long_text,
        long_text,
        prose("plain", 200),
        None,
    ]
    expected_texts = [*texts[:2], "", "", texts[4], ""]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = repeat_removal_digests(spark, str(tmp_path))
    assert result_df.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    counts = [(0, 0, 60, 1)] * 2 + [(len(long_text), 1, 60, 1)] * 2 + [(0, 0, 0, 0)] * 2
    expected = [
        (n, sha256(text.encode()).hexdigest(), *counts[n])
        for n, text in enumerate(expected_texts)
    ]
    columns = (
        "doc_id",
        "kept_sha256",
        "n_removed",
        "n_spans",
        "n_repeated_words",
        "n_passages",
    )
    assert collect_rows(result_df, *columns) == expected


@pytest.mark.parametrize("part_contexts", [20_000, 5])
def test_word_level_passages_match_brute_force(spark, part_contexts):
    base = prose("base", 400)
    words = prose("plain", 150).split()
    texts = [
        None,
        "",
        "-" * 500,
        "a " * 50,
        "b " * 51,
        "é c d " * 3000,
        f"{prose(0, 55)}. " * 2,
    ]
    texts += [" ".join([marker, *words[:49], marker]) for marker in "12"]
    # With this many adjacent words, some hashes partially collide. That must not extend the passage.
    texts += [" ".join([f"x{n}", *words[50:100], f"y{n}"]) for n in range(100)]
    texts += [separator.join(words[100:]) for separator in (" ", ",\n")]
    texts += [
        f"{prose(n, 3 * n)} {apply_random_edits(base, n, n % 9)}" for n in range(30)
    ]
    texts += [f"{prose('long', 30_000)} {base.upper()}", prose("twice", 52)]
    rows = [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (None, base),
        (2, prose("other", 100)),
    ]
    ids, texts = zip(*rows)
    masks = compute_repeated_byte_masks(
        [tuple(split_words(text)) for text in texts], 50
    )
    boundaries = [
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        for mask in masks
    ]
    expected = [
        (doc_id, offsets[::2], offsets[1::2])
        for doc_id, offsets in zip(ids, boundaries)
    ]
    result_df = remove_repeats(
        make_documents_df(spark, texts, ids), part_contexts=part_contexts, min_words=50
    )
    assert collect_rows(
        result_df, "doc_id", "passages.start", "passages.end"
    ) == sort_rows(expected)


def test_empty_input_returns_no_passages(spark):
    assert (
        collect_rows(
            remove_repeats(make_documents_df(spark, []), min_words=50), "passages"
        )
        == []
    )
