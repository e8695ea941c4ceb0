"""SentencePiece normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from marquee.llm.batches import sizes_to_offsets, concat_ranges

SPACE = ord(" ")
SPACE_MARKER = "▁".encode()


def _find_byte_offsets(
    data: np.ndarray, text_ends: np.ndarray, pattern: bytes
) -> np.ndarray:
    """Return the offsets of `pattern` in `data`, excluding matches that cross a text boundary."""
    positions = np.flatnonzero(data == pattern[0])
    positions = positions[
        positions + len(pattern)
        <= text_ends[np.searchsorted(text_ends, positions, "right")]
    ]
    for i, byte in enumerate(pattern):
        positions = positions[data[positions + i] == byte]
    return positions


class CharacterMap:
    """A model's compiled rules: a double-array trie of byte strings, and their replacements.

    User-defined symbols map to themselves and take precedence over all other rules.
    """

    def __init__(self, charsmap: bytes, symbols: list[bytes]):
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._symbols = sorted(symbols, key=len)
        pool = charsmap[4 + trie_size :]
        self._symbol_starts = len(pool) + sizes_to_offsets(
            [len(s) + 1 for s in self._symbols]
        )
        self.pool = np.frombuffer(
            pool + b"".join(s + b"\0" for s in self._symbols), np.uint8
        )
        self._pool_ends = np.flatnonzero(self.pool == 0)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the non-overlapping, leftmost-longest rule matches in each text.

        Returns their positions and lengths in `data`, and those of their replacements in `pool`.
        """
        lengths, pool_offsets = np.zeros((2, len(data)), np.int32)
        if len(self._units):
            self._walk_trie(data, offsets, lengths, pool_offsets)
        for symbol, start in zip(self._symbols, self._symbol_starts):
            positions = _find_byte_offsets(data, offsets[1:], symbol)
            lengths[positions], pool_offsets[positions] = len(symbol), start
        selected, last_match_end = [], 0
        for position in np.flatnonzero(lengths).tolist():
            if position >= last_match_end:
                selected.append(position)
                last_match_end = position + lengths[position]
        positions = np.array(selected, np.int64)
        pool_starts = pool_offsets[positions]
        pool_sizes = (
            self._pool_ends[np.searchsorted(self._pool_ends, pool_starts)] - pool_starts
        )
        return positions, lengths[positions], pool_starts, pool_sizes

    def _walk_trie(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        pool_offsets: np.ndarray,
    ) -> None:
        """Traverse the trie from every character at once, recording the longest match at each."""

        def child_offset(unit: np.ndarray) -> np.ndarray:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        positions = np.flatnonzero(data & 0xC0 != 0x80)
        remaining = offsets[np.searchsorted(offsets, positions, "right")] - positions
        nodes = np.full(len(positions), child_offset(self._units[0]))
        depth = 0
        while len(positions):
            labels = data[positions + depth]
            nodes = nodes ^ labels
            units = self._units[nodes]
            nodes ^= child_offset(units)
            depth += 1
            matched = (units & 0x800000FF == labels) & (labels != 0)
            has_leaf = matched & (units & 0x100 != 0)
            lengths[positions[has_leaf]] = depth
            pool_offsets[positions[has_leaf]] = (
                self._units[nodes[has_leaf]] & 0x7FFFFFFF
            )
            active = matched & (remaining > depth)
            positions = positions[active]
            remaining = remaining[active]
            nodes = nodes[active]


class AlignedTexts:
    """Texts in one buffer, with source offsets for every byte and for each text's start and end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.bounds = data, offsets
        self.sources = np.arange(len(data), dtype=np.int32)
        self.source_starts = offsets[:-1]
        self.source_ends = offsets[1:].copy()

    def drop(self, positions: np.ndarray) -> None:
        """Remove the bytes at `positions`, which must be in ascending order."""
        if len(positions):
            self.data, self.sources = np.delete(self.data, positions), np.delete(
                self.sources, positions
            )
            self.bounds = self.bounds - np.searchsorted(positions, self.bounds)

    def insert(self, positions: np.ndarray, values: np.ndarray | int) -> None:
        """Insert bytes before the ascending `positions`, reusing the source offsets there."""
        if len(positions):
            self.data = np.insert(self.data, positions, values)
            self.sources = np.insert(self.sources, positions, self.sources[positions])
            self.bounds = self.bounds + np.searchsorted(positions, self.bounds)


class Normaliser:
    """Applies a model's character map and whitespace rules to a batch of texts.

    Spaces are left unescaped, and the SentencePiece space marker is converted to a plain space.
    """

    def __init__(self, model: ModelProto):
        self._rules = model.normalizer_spec
        if (
            model.trainer_spec.treat_whitespace_as_suffix
            or not self._rules.escape_whitespaces
        ):
            raise ValueError("the model must mark white space at the start of words")
        symbols = [p.piece.encode() for p in model.pieces if p.type == p.USER_DEFINED]
        self._map = CharacterMap(self._rules.precompiled_charsmap, symbols)

    def normalise(self, data: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
        texts = AlignedTexts(data, offsets)
        self._replace(texts)
        if self._rules.remove_extra_whitespaces:
            self._squeeze_spaces(texts)
        self._unmark_spaces(texts)
        if self._rules.remove_extra_whitespaces:
            self._trim_ends(texts)
        if self._rules.add_dummy_prefix:
            sizes = np.diff(
                texts.bounds if self._rules.remove_extra_whitespaces else offsets
            )
            self._add_prefix(texts, sizes > 0)
        return texts

    def _replace(self, texts: AlignedTexts) -> None:
        positions, lengths, pool_starts, pool_sizes = self._map.matches(
            texts.data, texts.bounds
        )
        if self._rules.remove_extra_whitespaces:
            is_space = np.append(texts.data == SPACE, False)
            maps_to_space = (pool_sizes == 1) & (self._map.pool[pool_starts] == SPACE)
            is_space[concat_ranges(positions, lengths)] = np.repeat(
                maps_to_space, lengths
            )
            non_space_positions = np.flatnonzero(~is_space)
            texts.source_starts = non_space_positions[
                np.searchsorted(non_space_positions, texts.source_starts)
            ]
        texts.insert(
            np.repeat(positions, pool_sizes),
            self._map.pool[concat_ranges(pool_starts, pool_sizes)],
        )
        texts.drop(concat_ranges(positions + np.cumsum(pool_sizes), lengths))

    def _squeeze_spaces(self, texts: AlignedTexts) -> None:
        is_space = texts.data == SPACE
        at_start_or_after_space = np.r_[True, is_space]
        at_start_or_after_space[texts.bounds] = True
        texts.drop(np.flatnonzero(is_space & at_start_or_after_space[:-1]))

    def _unmark_spaces(self, texts: AlignedTexts) -> None:
        positions = _find_byte_offsets(texts.data, texts.bounds[1:], SPACE_MARKER)
        texts.insert(positions, SPACE)
        shifted_positions = positions + np.arange(1, len(positions) + 1)
        texts.drop(
            concat_ranges(shifted_positions, np.full(len(positions), len(SPACE_MARKER)))
        )

    def _trim_ends(self, texts: AlignedTexts) -> None:
        non_space_ends = np.r_[0, np.flatnonzero(texts.data != SPACE) + 1]
        starts, ends = texts.bounds[:-1], texts.bounds[1:]
        new_ends = np.maximum(
            non_space_ends[np.searchsorted(non_space_ends, ends, "right") - 1], starts
        )
        texts.source_ends[new_ends < ends] = texts.sources[new_ends[new_ends < ends]]
        texts.drop(concat_ranges(new_ends, ends - new_ends))

    def _add_prefix(self, texts: AlignedTexts, needs_prefix: np.ndarray) -> None:
        positions = texts.bounds[:-1][needs_prefix]
        texts.data = np.insert(texts.data, positions, SPACE)
        texts.sources = np.insert(
            texts.sources, positions, texts.source_starts[needs_prefix]
        )
        texts.bounds = texts.bounds + sizes_to_offsets(needs_prefix)
