"""Document-level toxicity scoring with a recurrent network (see `window_model`).

A single task trains the network on a bounded sample of the labelled documents. The vocabulary is
built from that sample, which limits the broadcast model's size. Scoring is one shuffle-free pass.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NewType

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import split_batches_by_size, map_texts
from marquee.llm.expressions import make_passthrough_aliases, text_or_empty
from marquee.llm.window_model import WindowClassifier
from marquee.llm.words import permute_hashes, hash_shingles
from marquee.sources.scratch import staged

TOXICITY_THRESHOLD = 0.3

_DEDUP_NUM_HASHES = 3
_DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ConstantClassifier:
    """Fallback that returns a constant score when the training data lacks one or both classes."""

    share: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), self.share)


# A pickled classifier that can be saved and reused. As with any pickle, load only trusted data.
Classifier = NewType("Classifier", bytes)


def _deduplicate_examples(examples: pa.Table) -> pa.Table:
    """Drop examples that share a MinHash value with an earlier example of the same label.

    Otherwise every word in a toxic text with many near-duplicates would be learned as toxic.
    """
    seen, is_new = set(), []
    for batch in split_batches_by_size(examples.to_batches(), "text"):
        hashes, offsets = hash_shingles(batch["text"], _DEDUP_SHINGLE_WORDS)
        minhashes = [
            np.minimum.reduceat(p, offsets[:-1])
            for p in permute_hashes(hashes, _DEDUP_NUM_HASHES)
        ]
        for label, signature in zip(
            batch["label"].to_pylist(), np.transpose(minhashes).tolist()
        ):
            dedup_keys = {
                (label, *indexed_hash) for indexed_hash in enumerate(signature)
            }
            is_new.append(seen.isdisjoint(dedup_keys))
            seen |= dedup_keys
    return examples.filter(is_new)


def _train(share: float, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = _deduplicate_examples(pa.Table.from_batches(batches).sort_by("doc_id"))
    yield pa.record_batch(
        {"model": [cloudpickle.dumps(WindowClassifier(examples, share))]}
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 10 << 20,
) -> Classifier:
    """Train a classifier to predict `labels.toxic` from document text, joining on `doc_id`.

    Null labels, null ids and labels with no matching document are ignored. A document is toxic if
    any of its labels is. If only one class is present, the model scores every text as that class;
    if there are no labels, it scores every text as 0.

    Args:
        max_rows: Maximum number of documents sampled per class, selected by a hash of `doc_id`.
        max_bytes: Sampling for a class also stops at this much text. Texts are never truncated.
    """
    label = F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("label")
    doc_labels = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(label)
    with staged(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    ) as doc_labels:
        n_total, n_toxic = doc_labels.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_toxic in (0, n_total):
            return Classifier(cloudpickle.dumps(ConstantClassifier(float(n_toxic > 0))))
        sample_order = F.xxhash64("doc_id"), "doc_id"
        class_samples = [
            doc_labels.filter(F.col("label") == n)
            .orderBy(*sample_order)
            .limit(max_rows)
            for n in (0, 1)
        ]
        texts = documents.select("doc_id", text_or_empty().alias("text"))
        sample = texts.join(
            F.broadcast(class_samples[0].union(class_samples[1])), "doc_id"
        )
        sample = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        text_bytes = F.octet_length("text")
        preceding_bytes = (
            F.sum(text_bytes).over(Window.partitionBy("label").orderBy(*sample_order))
            - text_bytes
        )
        examples = sample.withColumn("before", preceding_bytes).filter(
            F.col("before") < max_bytes
        )
        model_df = examples.repartition(1).mapInArrow(
            partial(_train, n_toxic / n_total), "model binary"
        )
        return Classifier(bytes(model_df.collect()[0].model))


def score_toxicity(
    documents: DataFrame, model: Classifier, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_columns` and a toxicity `score` between 0 and 1 for every row.

    The score depends only on the full, untruncated text, so duplicate rows get the same score.
    Null and empty texts are scored as a single empty window. A column named `score` in
    `keep_columns` is replaced, and empty input produces an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def make_scorer() -> Callable[[pa.Array], list[pa.Array]]:
        classifier = pickle.loads(broadcast_model.value)
        return lambda texts: [pa.array(classifier.scores(texts))]

    return map_texts(documents, make_scorer, "score double", keep_columns)


def drop_toxic(
    documents: DataFrame, model: Classifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all input columns."""
    aliases = make_passthrough_aliases(documents.columns)
    scored = score_toxicity(documents.toDF(*aliases), model, aliases)
    return (
        scored.filter(F.col("score") < threshold).drop("score").toDF(*documents.columns)
    )
