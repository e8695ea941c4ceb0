"""Minimiser-based suffix sampling and maximal repeat detection with an enhanced suffix array.

See Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004, and
Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from marquee.llm.batches import concat_ranges

_CHUNK_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _find_minimisers(
    chunk: np.ndarray, num_candidates: int, anchor_bytes: int
) -> np.ndarray:
    """Return the leftmost minimum-hash position in each window of `num_candidates` positions."""
    padded = np.concatenate((chunk, np.zeros(8, np.uint8)))
    ngrams = np.ndarray(len(chunk), "<u8", padded, strides=(1,))
    keys = (ngrams << np.uint64(8 * max(8 - anchor_bytes, 0))) * _HASH_MULTIPLIER
    keys = keys & ~_POSITION_MASK | np.arange(len(chunk), dtype=np.uint64)
    span = 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return (keys & _POSITION_MASK).view(np.int64)


def split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Split texts into maximal segments whose windows all share the same anchor.

    A window's anchor is its minimiser, a substring determined only by the window's bytes.

    Returns:
        The start, anchor and end offsets of each segment in `data`, and the number of segments
        per text.
    """
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    prev_anchor = -1
    for start in range(0, len(data) - window + 1, _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + window - 1]
        minimisers = _find_minimisers(chunk, window - anchor_bytes + 1, anchor_bytes)
        minimisers = minimisers[: len(chunk) - window + 1]
        changes = np.flatnonzero(
            np.r_[
                minimisers[0] + start != prev_anchor, minimisers[1:] != minimisers[:-1]
            ]
        )
        run_starts.append(changes + start)
        anchors.append(minimisers[changes] + start)
        prev_anchor = minimisers[-1] + start
    run_starts = np.concatenate([*run_starts, [len(data)]])
    anchors = np.concatenate(anchors)
    first_run = np.searchsorted(run_starts, offsets[:-1], "right") - 1
    end_run = np.searchsorted(run_starts, offsets[1:] - window, "right")
    counts = np.where(np.diff(offsets) >= window, end_run - first_run, 0)
    runs = concat_ranges(first_run, counts)
    starts = np.maximum(run_starts[runs], np.repeat(offsets[:-1], counts))
    ends = np.minimum(run_starts[runs + 1] - 1 + window, np.repeat(offsets[1:], counts))
    return starts, anchors[runs], ends, counts


def _common_prefix_length(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    difference = int.from_bytes(one[:length], "big") ^ int.from_bytes(
        other[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


def iter_lcp_intervals(
    sorted_strings: Sequence[bytes],
) -> Iterator[tuple[int, int, int, int]]:
    """Traverse the LCP interval tree of sorted strings bottom-up, in one stack-based pass.

    Yields each interval's depth, parent depth (-1 at the root), start index and exclusive end.
    """
    stack = [(-1, 0)]
    for end, depth in enumerate(
        [*map(_common_prefix_length, sorted_strings, sorted_strings[1:]), -1], 1
    ):
        start = end - 1
        while depth < stack[-1][0]:
            interval_depth, start = stack.pop()
            yield interval_depth, max(depth, stack[-1][0]), start, end
        if depth > stack[-1][0]:
            stack.append((depth, start))


def find_maximal_repeats(
    contexts: Sequence[bytes], anchors: Sequence[int], window: int
) -> Iterator[tuple[list[int], int, int]]:
    """Extend the windows shared by contexts with the same anchor to maximal repeats.

    The suffixes starting at the anchors are sorted, so each LCP interval is a right-maximal
    repeat. Its occurrences are then extended to the left until the preceding bytes differ, which
    gives a second interval tree. A pair of nodes, one from each tree, forms a repeat group if
    some window starts and ends on the edges to their parents.

    Yields each group's context indices and the repeat's length in bytes before and from the anchor.
    """
    suffixes = [context[anchor:] for context, anchor in zip(contexts, anchors)]
    suffix_array = sorted(range(len(contexts)), key=suffixes.__getitem__)
    sorted_suffixes = [suffixes[i] for i in suffix_array]
    left_contexts = [contexts[i][: anchors[i]][::-1] for i in suffix_array]
    seen = set()
    for depth, parent_depth, start, end in iter_lcp_intervals(sorted_suffixes):
        min_left_len = window - depth
        ranks = [
            rank
            for rank in range(start, end)
            if len(left_contexts[rank]) >= min_left_len
        ]
        ranks.sort(key=left_contexts.__getitem__)
        for left_len, parent_left_len, low, high in iter_lcp_intervals(
            [left_contexts[rank] for rank in ranks]
        ):
            if (
                left_len >= min_left_len
                and parent_left_len + parent_depth + 2 <= window
            ):
                group = ranks[low:high]
                right_len = _common_prefix_length(
                    sorted_suffixes[min(group)], sorted_suffixes[max(group)]
                )
                if (repeat_key := (min(group), left_len, right_len)) not in seen:
                    seen.add(repeat_key)
                    yield [suffix_array[rank] for rank in group], left_len, right_len
