from __future__ import annotations

import numpy as np
import pytest

from marquee.llm.recurrent import BidirectionalRNN, sigmoid
from marquee.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import make_documents_df, make_labelled_texts, prose
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (0, 0), (1, None), (2, 0), (9999, 1)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(250)] + edge_case_labels, LABEL_SCHEMA
    )
    documents_df = make_documents_df(
        spark, [*make_labelled_texts(range(250)), None], [*range(250), 3]
    )
    return fit_toxicity(documents_df, labels_df, max_rows=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalRNN(3, 2, rng)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_grads, input_grads = network.gradients(
        inputs, mask, lambda z: sigmoid(z) - labels
    )

    def compute_perturbed_loss(values: np.ndarray, delta: np.ndarray) -> float:
        values += delta
        logits = network.logits(inputs, mask)
        values -= delta
        return np.sum(np.logaddexp(0, logits) - labels * logits)

    pairs = [
        (inputs, input_grads),
        *((w, weight_grads[name]) for name, w in network.weights.items()),
    ]
    for values, gradient in pairs:
        delta = 1e-6 * rng.normal(size=values.shape)
        central_diff = (
            compute_perturbed_loss(values, delta)
            - compute_perturbed_loss(values, -delta)
        ) / 2
        assert central_diff == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_classifies_held_out_documents(spark, model):
    ids = range(1000, 1500)
    scored = collect_rows(
        score_toxicity(make_documents_df(spark, make_labelled_texts(ids), ids), model)
    )
    assert (
        np.mean([score >= TOXICITY_THRESHOLD for n, score in scored if n % 5 == 0])
        > 0.95
    )
    assert np.mean([score >= TOXICITY_THRESHOLD for n, score in scored if n % 5]) < 0.02


def test_scores_full_text_and_keeps_edge_case_rows(spark, model):
    long_text = prose("long", 250_000)
    texts = [None, "", "?!", long_text, f"{long_text} Zworkka!", "ka", "ka"]
    documents_df = make_documents_df(spark, texts, [1, 2, None, 4, 5, 6, 6])
    assert all(
        0 <= score <= 1
        for _, score in collect_rows(score_toxicity(documents_df, model))
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert collect_rows(filtered_df, "doc_id", "score") == [
        (n, "extra") for n in (None, 1, 2, 4, 6, 6)
    ]
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 0), (1, None)], 0), ([(0, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    documents_df = make_documents_df(spark, ["a", None])
    model = fit_toxicity(documents_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert collect_rows(score_toxicity(documents_df, model)) == [(0, score), (1, score)]


def test_training_on_empty_texts_predicts_base_rate(spark):
    documents_df = make_documents_df(spark, ["", None])
    model = fit_toxicity(
        documents_df, spark.createDataFrame([(0, 0), (1, 1)], LABEL_SCHEMA)
    )
    scores = [score for _, score in collect_rows(score_toxicity(documents_df, model))]
    assert scores == pytest.approx([0.5] * 2, abs=0.05)
