"""Shared training utilities: corpus-wide count tables, bounded sampling and gradient descent."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from stockweave.llm.texts import map_batches

PartitionCounter = Callable[[Iterable[pa.RecordBatch]], Mapping[str, np.ndarray]]

_CELLS_PER_CHUNK = 4096
_TASKS_PER_SUBTOTAL = 1000
_CHUNK_SCHEMA = "name string, offset long, cells binary"


def aggregate_count_tables(
    df: DataFrame, count_fn: PartitionCounter
) -> dict[str, np.ndarray]:
    """Sum, by name, the flat integer tables that ``count_fn`` produces for each partition of ``df``.

    Tables are summed in chunks with a two-level tree aggregation, so no task reads from every partition
    and only one copy of each table is collected. Their number and size must not depend on the corpus.
    """

    def emit_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, table in count_fn(batches).items():
            offsets = range(0, len(table), _CELLS_PER_CHUNK)
            yield _chunks_to_batch(
                {
                    (name, offset): table[offset : offset + _CELLS_PER_CHUNK]
                    for offset in offsets
                }
            )

    partial_counts = map_batches(df, emit_chunks, _CHUNK_SCHEMA)
    partial_counts = partial_counts.withColumn(
        "subtotal", floor(spark_partition_id() / _TASKS_PER_SUBTOTAL)
    )
    subtotals = partial_counts.repartition("name", "offset", "subtotal").mapInArrow(
        _sum_chunks, _CHUNK_SCHEMA
    )
    totals = defaultdict(list)
    for name, _, cells in sorted(
        subtotals.repartition("name", "offset")
        .mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
        .collect()
    ):
        totals[name].append(_decode_cells(cells))
    return {name: np.concatenate(parts) for name, parts in totals.items()}


def _sum_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for name, offset, cells in zip(batch["name"], batch["offset"], batch["cells"]):
            totals[name.as_py(), offset.as_py()] += _decode_cells(cells.as_py())
    if totals:
        yield _chunks_to_batch(totals)


def _chunks_to_batch(chunks: Mapping[tuple[str, int], np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        [*zip(*chunks), list(map(_encode_cells, chunks.values()))],
        ["name", "offset", "cells"],
    )


def _encode_cells(cells: np.ndarray) -> bytes:
    """Zigzag-encode ``cells`` and split them into byte planes so leading zeros compress well in the shuffle."""
    cells = cells.astype(np.int64)
    return (cells << 1 ^ cells >> 63).view(np.uint8).reshape(-1, 8).T.tobytes()


def _decode_cells(packed: bytes) -> np.ndarray:
    zigzag = np.frombuffer(packed, np.uint8).reshape(8, -1).T.flatten().view(np.int64)
    return zigzag >> 1 ^ -(zigzag & 1)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` document ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored; conflicts resolve to 1.
    """
    valid_labels = labels.filter(col("label").cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    # Downsample first to keep the final sort small regardless of the number of labels.
    sample_modulus = max(doc_labels.count() // max(2 * max_examples, 1), 1)
    downsampled = doc_labels.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
    selected_labels = downsampled.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs.select("doc_id", "text").join(broadcast(selected_labels), "doc_id")


def descend(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence],
    n_steps: int,
    rate: float,
) -> None:
    """Optimise ``weights`` in place with Adam, decaying the learning rate linearly from ``rate`` to zero."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, n_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradient_fn()
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Smooth binary labels as in Platt (1999) to avoid overconfidence on small samples."""
    n_positive = labels.sum()
    return np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
