"""Batch text encoding with a tokenizer from the `tokenizers` library."""

from __future__ import annotations

import json
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from marquee.llm.batches import sizes_to_offsets, flatten_bytes
from marquee.llm.word_cache import WordCache

# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def _supports_per_word_encoding(tokenizer: Tokenizer, config: dict) -> bool:
    """Return whether this is a plain byte-level BPE whose tokens never cross a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and config["model"].get("type") == "BPE"
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in config["model"]["vocab"] for byte in pre_tokenizer.alphabet())
        and all(
            re.fullmatch(r"[\w<>|\[\]/]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Produces the same token ids as the library on whole texts, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if _supports_per_word_encoding(self._tokenizer, config):
            vocabulary = self._tokenizer.get_vocab()
            token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
            token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
            self._cache = WordCache(self._encode_words, token_lengths)
            added_token_lead_bytes = [
                ord(token["content"][0]) for token in config["added_tokens"]
            ]
            self._is_solid = ~np.isin(
                np.arange(256), _WHITESPACE_LEAD_BYTES + added_token_lead_bytes
            )
            self._is_letter = np.isin(
                np.arange(256), list(string.ascii_letters.encode())
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offsets into it."""
        if self._cache:
            data, offsets = flatten_bytes(texts)
            return self._cache.encode(data, offsets, self._cuts(data, offsets))
        ids_per_text = [
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.uint32
        ), sizes_to_offsets(list(map(len, ids_per_text)))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of positions where the byte-level regex splits regardless of context."""
        split_mask = np.zeros(len(data), bool)
        current_bytes, next_bytes = data[:-1], data[1:]
        # A regular byte cannot start whitespace or an added token.
        is_regular = np.append(self._is_solid.take(data), False)
        is_regular[offsets] = False
        next_is_regular = is_regular[1:-1]
        is_line_end = (current_bytes == ord("\n")) & next_is_regular
        split_mask[:-1] = is_line_end | (current_bytes == ord(" ")) & next_is_regular
        next_is_punctuation = (next_bytes == ord(".")) | (next_bytes == ord(","))
        split_mask[1:] |= (
            is_line_end | self._is_letter.take(current_bytes) & next_is_punctuation
        )
        return split_mask

    def _encode_words(self, words: list[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([words], **options)[0].ids
