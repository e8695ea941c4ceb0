"""Vectorised word splitting, shingling and MinHash permutations for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from marquee.llm.batches import sizes_to_offsets, concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit rolling hash of each slice `values[start:end]`. Slices may overlap."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    weighted = np.cumprod(
        np.broadcast_to(np.uint64(_HASH_BASE), len(values)), out=prefix_sums[1:]
    )
    weighted *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = np.cumprod(
        np.broadcast_to(np.uint64(_INVERSE_HASH_BASE), len(prefix_sums))
    )
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _fold_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase code points, mapping anything other than letters, marks and digits to 0."""
    alphabet = [
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points > 127])).tolist(),
    ]
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
    for code_point in alphabet:
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points)


class Words:
    """A batch of texts split into words: lowercased runs of letters, marks and digits.

    Attributes:
        characters: All code points, with at least one 0 on either side of each word.
        starts, ends: The start and end offsets of each word in `characters`.
        hashes: A 64-bit hash of each word.
        bounds: Word offsets per text. Text i contains words `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        strings = [raw.decode(errors="replace") for raw in encoded]
        joined = " ".join(["", *strings, ""])
        self.characters = _fold_code_points(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        boundaries = np.flatnonzero(np.diff(self.characters != 0)) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.hashes = hash_slices(self.characters, self.starts, self.ends)
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(s) + 1 for s in strings])
        )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word shingles in text order, and each text's offsets into them.

    Every text has at least one shingle. A text with fewer than `shingle_size` words forms a single
    shingle. A text with no words is hashed by its raw bytes, so it only matches identical texts.
    """
    words = Words(texts)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_size + 1, 1)
    starts = concat_ranges(words.bounds[:-1], counts)
    hashes = hash_slices(
        words.hashes, starts, starts + np.repeat(n_words.clip(max=shingle_size), counts)
    )
    offsets = sizes_to_offsets(counts)
    for row in np.flatnonzero(n_words == 0):
        hashes[offsets[row]] = xxhash.xxh3_64_intdigest(texts[row].as_buffer())
    return hashes, offsets


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def permute_hashes(hashes: np.ndarray, num_permutations: int) -> Iterator[np.ndarray]:
    """Yield the hashes under fixed 32-bit permutations. Each result overwrites the previous one."""
    high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(high_bits)
    seeds = splitmix64(np.arange(1, 2 * num_permutations + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    for mask, multiplier in seeds.reshape(num_permutations, 2):
        np.bitwise_xor(high_bits, mask, out=permuted)
        permuted *= multiplier | np.uint32(1)
        yield permuted
