"""Test the quality classifier on synthetic prose and low-quality text."""

import random

import numpy as np
import pytest

from stockweave.llm.quality import fit_quality, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    add_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"


def examples(seed, n_texts):
    rng, samples = random.Random(seed), []
    for _ in range(n_texts):
        tokens = words(rng, rng.randint(40, 90))
        tokens = [rng.choice([word, word, "the", "of", f"{word}."]) for word in tokens]
        low_quality_text = rng.choice(
            [" | ".join(tokens), "### ".join(tokens), " ".join(sorted(tokens[:4] * 15))]
        )
        samples.append(
            (" ".join(tokens), 1) if rng.random() < 0.6 else (low_quality_text, 0)
        )
    return samples


def fit_model(spark, samples, **options):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(samples)] + [
        (None, 1),
        (3, None),
        (10**6, 0),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [text for text, _ in samples] + [None, ""]), "features"
    )
    return fit_quality(
        docs_df, spark.createDataFrame(labels * 2, LABELS_SCHEMA), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, examples(1, 400), max_examples=300)


def test_held_out_accuracy(spark, model):
    texts, labels = zip(*examples(2, 200))
    scores = collect_by_doc_id(
        score_quality(documents(spark, texts), model), "quality_score"
    )
    assert (
        np.mean([(scores[i] > 0.5) == label for i, label in enumerate(labels)]) >= 0.97
    )


def test_larger_vocabulary_learns_more_word_vectors(spark, model):
    larger_model = fit_model(
        spark, examples(1, 400), max_examples=300, vocabulary_bits=17
    )
    assert len(larger_model.word_vectors) == 2**17
    assert (
        larger_model.word_vectors.any(axis=1).sum()
        > model.word_vectors.any(axis=1).sum()
    )
    texts, labels = zip(*examples(2, 200))
    scores = collect_by_doc_id(
        score_quality(documents(spark, texts), larger_model), "quality_score"
    )
    assert (
        np.mean([(scores[i] > 0.5) == label for i, label in enumerate(labels)]) >= 0.97
    )


def test_probabilities_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(3)
    noisy_model = fit_model(
        spark,
        [(text, label ^ (rng.random() < 0.2)) for text, label in examples(4, 2000)],
    )
    texts, labels = zip(*examples(5, 300))
    scores = collect_by_doc_id(
        score_quality(documents(spark, texts), noisy_model), "quality_score"
    )
    scores, true_probs = np.array([scores[i] for i in range(300)]), np.where(
        labels, 0.8, 0.2
    )
    confidence = np.maximum(scores, 1 - scores)
    expected_accuracy = np.where(scores > 0.5, true_probs, 1 - true_probs)
    assert noisy_model.network.temperature > 1
    assert confidence.mean() == pytest.approx(expected_accuracy.mean(), abs=0.07)


def test_edge_case_text_scores_are_independent_of_row_order(spark, model):
    docs_df = add_conflicting_columns(
        documents(
            spark, [(None, text) for text in EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]]
        ),
        "quality_score",
    )
    scores = [
        row.quality_score for row in score_quality(docs_df.coalesce(1), model).collect()
    ]
    assert len(scores) == 14 and all(0 <= score <= 1 for score in scores)
    assert scores == pytest.approx(scores[::-1]) and scores[:3] == pytest.approx(
        [scores[0]] * 3
    )


def test_empty_tables(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
    empty_model = fit_quality(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_by_doc_id(
        score_quality(documents(spark, ["any text"]), empty_model), "quality_score"
    ) == {0: 0.5}
