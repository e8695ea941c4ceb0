"""A cache for tokenising each distinct word once instead of once per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

from marquee.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# Maximum bytes of words cached per task. Frequent words appear early, so the first seen are kept.
_MOST_BYTES = 4 << 20
_WORDS_PER_CALL = 256


class WordCache:
    """Caching wrapper for a tokenizer whose tokens never cross the given word boundaries.

    Args:
        encode: Returns the concatenated token ids for a list of words.
        token_lengths: The number of input bytes each token id represents.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[int]], token_lengths: np.ndarray
    ):
        self._encode = encode
        self._widths = token_lengths
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._id_bounds = sizes_to_offsets([])

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts in `data`, and each text's offsets into those ids."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._learn(words.dictionary[n_cached:])
        word_indices = words.indices.to_numpy()[n_cached:]
        counts = np.diff(self._id_bounds).take(word_indices)
        ids = self._ids.take(concat_ranges(self._id_bounds.take(word_indices), counts))
        n_retained = (
            np.searchsorted(flatten_bytes(words.dictionary)[1], _MOST_BYTES, "right")
            - 1
        )
        self._words, self._id_bounds = (
            words.dictionary[:n_retained],
            self._id_bounds[: n_retained + 1],
        )
        self._ids = self._ids[: self._id_bounds[-1]]
        return ids, sizes_to_offsets(counts)[np.searchsorted(word_offsets, offsets)]

    def _learn(self, new: pa.Array) -> None:
        words = new.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._encode, batches)), np.uint32)
        ends = np.searchsorted(
            sizes_to_offsets(self._widths[ids]), flatten_bytes(new)[1][1:]
        )
        self._id_bounds = np.concatenate((self._id_bounds, len(self._ids) + ends))
        self._ids = np.concatenate((self._ids, ids))
