"""A sliding-window text classifier with top-k pooling over window scores.

Each word is represented by two vectors: its own embedding and the sum of its character n-gram
embeddings, which also covers out-of-vocabulary words. Every window gets a non-negative score, and
a text's top-k scores are summed into its log odds. One explicit insult is therefore enough, an
ambiguous word counts only in combination with others, and clean text cannot dilute either signal.

Labels apply to whole texts, so training uses the windows that currently score highest. To
bootstrap that selection, one dimension of each embedding is initialised from the feature's
log-count ratio (Wang and Manning, "Baselines and bigrams", 2012).
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa

from marquee.llm.batches import (
    sizes_to_offsets,
    split_batches_by_size,
    offsets_to_parent_indices,
    concat_ranges,
)
from marquee.llm.recurrent import Adam, BidirectionalRNN, sigmoid
from marquee.llm.words import Words, sorted_unique, hash_slices

WINDOW_WORDS = 32
STRIDE_WORDS = 24
TOP_K_WINDOWS = 4

_DEFAULT_LOG_ODDS = -6

_NGRAM_LENGTHS = (4, 5)
_EMBEDDING_DIM = 8
_HIDDEN_SIZE = 8
_WINDOW_BATCH_SIZE = 512

_BATCH_BYTES = 1 << 19
_TRAINING_ITERATIONS = 40
_STEPS_PER_ITERATION = 3
_NETWORK_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.05

# Minimum number of occurrences in the training data for a feature to get an embedding.
_MIN_FEATURE_COUNT = 3

# An embedding is initialised to zero unless the feature's log-likelihood ratio exceeds this multiple
# of log(vocabulary size) and it raises the log odds by more than topic or language alone would.
_SIGNIFICANCE_THRESHOLD = 0.7
_MIN_LOG_ODDS = 2


class WindowedTexts:
    """A batch of texts as sliding windows of distinct-word indices, with hashed word features.

    Attributes:
        features: Hashes of the distinct words, followed by hashes of their character n-grams.
        gram_bounds: Offsets of each distinct word's n-grams in `features`.
        window_bounds: Offsets of each text's windows. Even an empty text has one window.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self._codes, unique_hashes = pd.factorize(words.hashes)
        self._word_bounds = words.bounds
        occurrences = np.empty(len(unique_hashes), np.int64)
        occurrences[self._codes] = np.arange(len(self._codes))
        sizes = (words.ends - words.starts)[occurrences] + 2
        padded_chars = (
            words.characters[concat_ranges(words.starts[occurrences] - 1, sizes)] + 1
        )
        counts = np.maximum(np.subtract.outer(sizes + 1, _NGRAM_LENGTHS), 0)
        starts = concat_ranges(
            np.repeat(sizes_to_offsets(sizes)[:-1], len(_NGRAM_LENGTHS)), counts.ravel()
        )
        lengths = np.repeat(np.tile(_NGRAM_LENGTHS, len(sizes)), counts.ravel())
        self.features = np.concatenate(
            (unique_hashes, hash_slices(padded_chars, starts, starts + lengths))
        )
        self.gram_bounds = len(unique_hashes) + sizes_to_offsets(counts.sum(axis=1))

        n_windows = 1 + -(
            -np.maximum(np.diff(words.bounds) - WINDOW_WORDS, 0) // STRIDE_WORDS
        )
        self.window_bounds = sizes_to_offsets(n_windows)
        relative_starts = (
            concat_ranges(np.zeros_like(n_windows), n_windows) * STRIDE_WORDS
        )
        self._window_starts = np.repeat(words.bounds[:-1], n_windows) + relative_starts
        self._window_limits = np.repeat(words.bounds[1:], n_windows)
        self._codes = np.append(self._codes, -1).astype(np.int32)

    def windows(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the distinct-word index at each step of the given windows, padded with -1."""
        positions = self._window_starts[indices] + np.arange(WINDOW_WORDS)[:, None]
        return self._codes[
            np.where(positions < self._window_limits[indices], positions, -1)
        ]

    def worst(self, window_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each text's top-k windows by score, and their text indices."""
        text_indices = offsets_to_parent_indices(self.window_bounds)
        is_top_k = (
            np.arange(len(text_indices)) - self.window_bounds[text_indices]
            < TOP_K_WINDOWS
        )
        return (
            np.lexsort((-window_scores, text_indices))[is_top_k],
            text_indices[is_top_k],
        )

    def grams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices of the words' n-grams, and each n-gram's index in `words`."""
        counts = np.diff(self.gram_bounds)[words]
        return concat_ranges(
            self.gram_bounds[words], counts
        ), offsets_to_parent_indices(sizes_to_offsets(counts))

    def tally(self, labels: np.ndarray) -> pd.DataFrame:
        """Count each feature's total `uses` and `positive` uses, counting a word once per text."""
        pairs = sorted_unique(
            offsets_to_parent_indices(self._word_bounds) << 32 | self._codes[:-1]
        )
        text_indices, words = np.divmod(pairs, 1 << 32)
        feature_to_word = np.r_[
            np.arange(len(self.gram_bounds) - 1),
            offsets_to_parent_indices(self.gram_bounds),
        ]
        word_counts = {
            "uses": np.bincount(words),
            "positive": np.bincount(words, labels[text_indices]),
        }
        return pd.DataFrame(
            {name: n[feature_to_word] for name, n in word_counts.items()}, self.features
        )


def _log_count_ratios(counts: pd.DataFrame) -> np.ndarray:
    """Return each feature's log-count ratio in excess of `_MIN_LOG_ODDS`, or 0 if insignificant."""
    positive = counts["positive"].to_numpy()
    total = counts["uses"].to_numpy()
    base_rate = (positive.sum() + 1) / (total.sum() + 2)
    feature_rate = (positive + base_rate) / (total + 1)
    pos_log_ratio = np.log(feature_rate / base_rate)
    neg_log_ratio = np.log((1 - feature_rate) / (1 - base_rate))
    log_likelihood_ratio = positive * pos_log_ratio + (total - positive) * neg_log_ratio
    is_significant = log_likelihood_ratio > _SIGNIFICANCE_THRESHOLD * np.log(
        len(counts) + 1
    )
    return np.where(
        is_significant, np.maximum(pos_log_ratio - neg_log_ratio - _MIN_LOG_ODDS, 0), 0
    )


def _pool_window_logits(logits: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Pool window logits into per-text log odds. `texts` holds each window's text index."""
    return _DEFAULT_LOG_ODDS + np.bincount(texts, np.logaddexp(0, logits))


class WindowClassifier:
    """Binary classifier trained on construction from a `text`, `label` table with both classes.

    Args:
        share: The positive class rate in the full dataset that the examples were sampled from.
    """

    def __init__(self, examples: pa.Table, share: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        shuffled = examples.take(rng.permutation(len(examples))).combine_chunks()
        batches = list(
            split_batches_by_size(shuffled.to_batches(), "text", _BATCH_BYTES)
        )
        counts = None
        for batch in batches:
            batch_counts = WindowedTexts(batch["text"]).tally(batch["label"].to_numpy())
            counts = (
                pd.concat([counts, batch_counts]).groupby(level=0, sort=False).sum()
            )
        counts = counts[counts["uses"] >= _MIN_FEATURE_COUNT]
        sample_share = examples["label"].to_numpy().mean()

        self._vocabulary = counts.index
        # The last embedding is shared by all out-of-vocabulary features and stays zero.
        self._vectors = np.zeros((_EMBEDDING_DIM, len(counts) + 1), np.float32)
        self._vectors[0, :-1] = _log_count_ratios(counts) / 8
        self._network = BidirectionalRNN(2 * _EMBEDDING_DIM, _HIDDEN_SIZE, rng)
        self._prior_shift = np.log(share / (1 - share)) - np.log(
            sample_share / (1 - sample_share)
        )
        self._train(batches)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive class probability for each text."""
        windowed = WindowedTexts(texts)
        logits = self._window_logits(windowed)
        top_windows, text_indices = windowed.worst(logits)
        return sigmoid(
            _pool_window_logits(logits[top_windows], text_indices) + self._prior_shift
        )

    def _look_up(
        self, windowed: WindowedTexts, words: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return vocabulary ids for the words and their known n-grams, and each n-gram's word."""
        ngrams, ngram_to_word = windowed.grams_of(words)
        vocab_ids = self._vocabulary.get_indexer(
            windowed.features[np.r_[words, ngrams]]
        )
        in_vocab = vocab_ids[len(words) :] >= 0
        return (
            vocab_ids[: len(words)],
            vocab_ids[len(words) :][in_vocab],
            ngram_to_word[in_vocab],
        )

    def _embed(
        self, word_ids: np.ndarray, ngram_ids: np.ndarray, ngram_to_word: np.ndarray
    ) -> np.ndarray:
        """Return one input vector per word, followed by a zero vector for padding."""
        inputs = np.zeros((2 * _EMBEDDING_DIM, len(word_ids) + 1), np.float32)
        for dim, component in enumerate(self._vectors):
            inputs[dim, :-1] = component.take(word_ids)
            inputs[_EMBEDDING_DIM + dim, :-1] = np.bincount(
                ngram_to_word, component[ngram_ids], len(word_ids)
            )
        return np.ascontiguousarray(inputs.T)

    def _embed_all(self, windowed: WindowedTexts) -> np.ndarray:
        return self._embed(
            *self._look_up(windowed, np.arange(len(windowed.gram_bounds) - 1))
        )

    def _window_logits(self, windowed: WindowedTexts) -> np.ndarray:
        embeddings, logits = self._embed_all(windowed), []
        for start in range(0, windowed.window_bounds[-1], _WINDOW_BATCH_SIZE):
            windows = windowed.windows(slice(start, start + _WINDOW_BATCH_SIZE))
            inputs = embeddings.take(windows, axis=0).transpose(0, 2, 1)
            logits.append(self._network.logits(inputs, windows >= 0))
        return np.concatenate(logits)

    def _train(self, batches: list[pa.RecordBatch]) -> None:
        optimiser = Adam(self._network.weights)
        for iteration, batch in zip(range(_TRAINING_ITERATIONS), cycle(batches)):
            windowed = WindowedTexts(batch["text"])
            progress = iteration / _TRAINING_ITERATIONS
            if progress < 0.5:
                ratios = self._embed_all(windowed)[:, ::_EMBEDDING_DIM].sum(axis=1)
                window_scores = ratios[windowed.windows(slice(None))].max(axis=0)
            else:
                window_scores = self._window_logits(windowed)
            self._fit(
                windowed,
                window_scores,
                batch["label"].to_numpy(),
                optimiser,
                1 - progress,
            )

    def _fit(
        self,
        windowed: WindowedTexts,
        window_scores: np.ndarray,
        labels: np.ndarray,
        optimiser: Adam,
        lr_scale: float,
    ) -> None:
        """Run `_STEPS_PER_ITERATION` gradient steps on a batch's cross-entropy loss."""

        def loss_gradient(logits: np.ndarray) -> np.ndarray:
            errors = (
                sigmoid(_pool_window_logits(logits, text_indices)) - labels
            ) / len(labels)
            return errors[text_indices] * sigmoid(logits)

        top_windows, text_indices = windowed.worst(window_scores)
        windows = windowed.windows(top_windows)
        mask = windows >= 0
        unique_words = sorted_unique(windows[mask])
        input_indices = np.where(
            mask, np.searchsorted(unique_words, windows), len(unique_words)
        )
        word_ids, ngram_ids, ngram_to_word = self._look_up(windowed, unique_words)
        for _ in range(_STEPS_PER_ITERATION):
            inputs = self._embed(word_ids, ngram_ids, ngram_to_word)[
                input_indices
            ].transpose(0, 2, 1)
            d_weights, d_inputs = self._network.gradients(inputs, mask, loss_gradient)
            optimiser.step(d_weights, lr_scale * _NETWORK_LEARNING_RATE)
            updates = [
                np.bincount(
                    input_indices.ravel(), grad.ravel(), len(unique_words) + 1
                ).astype(np.float32)
                for grad in d_inputs.transpose(1, 0, 2)
                * (lr_scale * _EMBEDDING_LEARNING_RATE)
            ]
            for dim, component in enumerate(self._vectors):
                np.subtract.at(component, word_ids, updates[dim][:-1])
                np.subtract.at(
                    component, ngram_ids, updates[_EMBEDDING_DIM + dim][ngram_to_word]
                )
            self._vectors[:, -1] = 0
