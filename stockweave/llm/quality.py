"""Document quality classifier based on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Every token has a fixed, sparse, random index vector. Its word vector is the sum of the index vectors
of its context tokens across the corpus. Word vectors are pooled per document and fed to a two-layer
neural network, which is calibrated with temperature scaling.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from stockweave.llm.arrays import (
    is_segment_start,
    segment_ids,
    hash_integers,
    hash_slices,
    segment_sums,
    top_bits,
)
from stockweave.llm.fitting import (
    descend,
    sample_labelled_docs,
    sigmoid,
    smooth_labels,
    aggregate_count_tables,
)
from stockweave.llm.texts import Texts, annotate, byte_class, iter_chunks

# Tokens are case-sensitive runs of alphanumeric characters or of punctuation.
_TOKEN_CLASSES = byte_class(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")
_DIMENSION_BITS = 6
_N_DIMENSIONS = 2**_DIMENSION_BITS
_N_FEATURES = _N_DIMENSIONS + 4
_INDEX_SIGNS = (1, -1, 1, -1)
_CONTEXT_DISTANCES = (1, 2)
# Word vectors are scaled to this norm and quantized to int8, so pooling is exact regardless of chunking.
_QUANTIZATION_SCALE = 127
_TOKENS_PER_BATCH = 4096
_N_HIDDEN = 32
_BATCH_SIZE = 256
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class Network:
    """Two-layer neural network with feature standardisation and temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and calibrated logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_bias)
        return (
            inputs,
            hidden,
            (hidden @ self.output_weights + self.output_bias) / self.temperature,
        )


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and classifier trained by :func:`fit_quality`."""

    word_vectors: np.ndarray
    network: Network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    vocabulary_bits: int = 15,
) -> QualityModel:
    """Build word vectors from all ``docs`` and train a classifier on at most ``max_examples`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for high quality, 0 for low); rows with a null
    in either are ignored. A fifth of the examples is held out for temperature calibration. If several
    texts share an id, only one is used. With no examples, every text scores 0.5.

    Tokens are hashed to ``2 ** vocabulary_bits`` word vectors, so colliding tokens share a vector. Each
    extra bit halves the collision rate and doubles memory use: a vector takes 512 bytes in every task
    during fitting, several times that where the counts are collected, and 64 bytes in the model.
    """
    if vocabulary_bits < 1:
        raise ValueError(f"vocabulary_bits must be at least 1, not {vocabulary_bits}")
    vectors = _build_word_vectors(docs, vocabulary_bits)
    sample = sample_labelled_docs(docs, labels, max_examples)
    pooled = annotate(
        sample,
        lambda texts: [list(map(bytes, _extract_pooled_features(texts, vectors)))],
        "features binary",
        False,
    )
    deduplicated = pooled.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    examples = deduplicated.withColumn("order", xxhash64("features")).toArrow()
    examples = examples.sort_by([("order", "ascending"), ("doc_id", "ascending")])
    features = np.frombuffer(b"".join(examples["features"].to_pylist())).reshape(
        -1, _N_FEATURES
    )
    targets = examples["label"].to_numpy()
    is_calibration = examples["order"].to_numpy() % 5 == 0
    network = _train_network(features[~is_calibration], targets[~is_calibration])
    return QualityModel(
        vectors,
        _calibrate_temperature(
            network, features[is_calibration], targets[is_calibration]
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``quality_score``, the probability that the document as a whole is high quality.

    Null and blank texts are scored as having no tokens. Each row is scored independently using
    only its text, so ids may be null or duplicated.
    """

    def score_batch(texts: Texts) -> list[np.ndarray]:
        return [
            sigmoid(
                model.network.layers(
                    _extract_pooled_features(texts, model.word_vectors)
                )[-1]
            )
        ]

    return annotate(docs, score_batch, "quality_score double")


def _hash_tokens(texts: Texts, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = texts.tokens(_TOKEN_CLASSES)
    return (
        top_bits(hash_slices(texts.data, tokens.starts, tokens.ends), n_bits),
        tokens.bounds,
    )


def _build_word_vectors(docs: DataFrame, n_bits: int) -> np.ndarray:
    def accumulate_contexts(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        contexts = np.zeros(_N_DIMENSIONS << n_bits, np.int64)
        for _, texts in iter_chunks(batches):
            token_ids, bounds = _hash_tokens(texts, n_bits)
            text_ids = segment_ids(bounds)
            hashes = hash_integers(token_ids).view(np.int64)
            for distance in _CONTEXT_DISTANCES:
                left = np.flatnonzero(text_ids[:-distance] == text_ids[distance:])
                for positions, offset in (
                    (left, distance),
                    (left + distance, -distance),
                ):
                    start = token_ids[positions] * _N_DIMENSIONS
                    index_vector = hashes[positions + offset]
                    for entry, sign in enumerate(_INDEX_SIGNS):
                        # Rotate the index vector by its offset from the target word to encode word order.
                        dimension = (
                            index_vector >> entry * _DIMENSION_BITS
                        ) + offset & _N_DIMENSIONS - 1
                        np.add.at(contexts, start + dimension, sign)
        return {"contexts": contexts}

    totals = aggregate_count_tables(
        docs.select(col("text").cast("string")), accumulate_contexts
    ) or accumulate_contexts([])
    contexts = totals["contexts"].reshape(-1, _N_DIMENSIONS).astype(np.float32)
    return np.rint(
        _QUANTIZATION_SCALE
        * contexts
        / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    ).astype(np.int8)


def _extract_pooled_features(texts: Texts, word_vectors: np.ndarray) -> np.ndarray:
    """Return each text's word vector mean and variance, adjacent-token similarity and repeat rate, and log length."""
    token_ids, bounds = _hash_tokens(texts, len(word_vectors).bit_length() - 1)
    text_ids = segment_ids(bounds)
    vector_sums = np.zeros((len(texts), _N_DIMENSIONS), np.int64)
    similarity_sums = np.zeros(len(texts))
    for start in range(0, len(token_ids), _TOKENS_PER_BATCH):
        token_slice = slice(start, start + _TOKENS_PER_BATCH + 1)
        vectors = word_vectors.take(token_ids[token_slice], axis=0).astype(np.float32)
        batch_text_ids = text_ids[token_slice]
        text_slice = slice(batch_text_ids[0], batch_text_ids[-1] + 1)
        batch_bounds = np.clip(
            bounds[batch_text_ids[0] : batch_text_ids[-1] + 2] - start,
            0,
            _TOKENS_PER_BATCH,
        )
        vector_sums[text_slice] += segment_sums(vectors, batch_bounds).astype(np.int64)
        dot_products = np.einsum("ij,ij->i", vectors[:-1], vectors[1:]) * (
            batch_text_ids[:-1] == batch_text_ids[1:]
        )
        similarity_sums[text_slice] += np.bincount(
            batch_text_ids[1:] - batch_text_ids[0], dot_products, len(batch_bounds) - 1
        )

    n_tokens = np.diff(bounds)
    mean = vector_sums / (_QUANTIZATION_SCALE * np.maximum(n_tokens, 1))[:, None]
    variance = (n_tokens > 0) - (mean**2).sum(axis=1)
    n_pairs = np.maximum(n_tokens - 1, 1)
    n_repeats = segment_sums(
        (token_ids == np.roll(token_ids, 1)) & ~is_segment_start(bounds), bounds
    )
    return np.column_stack(
        [
            mean,
            variance,
            similarity_sums / (_QUANTIZATION_SCALE**2 * n_pairs),
            n_repeats / n_pairs,
            np.log1p(n_tokens),
        ]
    )


def _train_network(features: np.ndarray, targets: np.ndarray) -> Network:
    rng = np.random.default_rng(0)
    hidden_weights = rng.normal(0, 0.3 / np.sqrt(_N_FEATURES), (_N_FEATURES, _N_HIDDEN))
    weights = [hidden_weights, np.zeros(_N_HIDDEN), np.zeros(_N_HIDDEN), np.zeros(1)]
    if not len(targets):
        return Network(np.zeros(_N_FEATURES), np.ones(_N_FEATURES), *weights)
    # Use one scale for the whole mean vector so that noise in its many dimensions does not dominate other features.
    scale = features.std(axis=0)
    scale[:_N_DIMENSIONS] = np.linalg.norm(scale[:_N_DIMENSIONS]) / 2
    network = Network(features.mean(axis=0), scale + 0.01, *weights)

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(targets), size=_BATCH_SIZE)
        inputs, hidden, logits = network.layers(features[batch])
        error = (sigmoid(logits) - targets[batch]) / _BATCH_SIZE
        hidden_error = np.outer(error, network.output_weights) * (1 - hidden**2)
        return [
            inputs.T @ hidden_error + _WEIGHT_DECAY * network.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * network.output_weights,
            error.sum(),
        ]

    descend(weights, compute_gradients, n_steps=1500, rate=0.01)
    return network


def _calibrate_temperature(
    network: Network, features: np.ndarray, targets: np.ndarray
) -> Network:
    """Return ``network`` with the temperature that minimises log loss on the held-out examples."""
    if not len(targets):
        return network
    temperatures = np.geomspace(0.25, 16, 121)
    logits = network.layers(features)[-1] / temperatures[:, None]
    losses = (np.logaddexp(0, logits) - smooth_labels(targets) * logits).sum(axis=1)
    return replace(network, temperature=float(temperatures[losses.argmin()]))
