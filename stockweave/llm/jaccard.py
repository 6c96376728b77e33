"""Exact Jaccard similarity self-join of documents, based on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Compute PartEnum signatures for the remaining documents and find the signatures they share.
3. Apply prefix filtering: drop as many of each document's most frequent signatures as possible without
   missing a match. This prevents boilerplate from turning unrelated documents into candidates.
4. Group documents into neighbourhoods by their remaining signatures and verify similarity within each.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from stockweave.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    is_segment_start,
    segment_ids,
    concat_ranges,
    hash_integers,
    label_components,
    segment_sums,
)
from stockweave.llm.collisions import shared_signatures
from stockweave.llm.components import (
    connected_components,
    get_component_members,
    with_component,
)
from stockweave.llm.linking import (
    find_linked_components,
    sum_neighbour_weights,
    split_large_neighbourhoods,
)
from stockweave.llm.partenum import PartEnum
from stockweave.llm.texts import CHUNK_BYTES, NOT_SPACE, Texts, annotate, iter_chunks
from stockweave.llm.workspace import (
    Workspace,
    fits_corpus_broadcast,
    stored,
    temporary_workspace,
    join_findings,
)
from stockweave.operators.joins import lookup

_SUMMARY_SCHEMA = "n_shingles long, digest binary, n_signatures long, n_shared_0 long, n_shared_1 long"
_SHINGLES_PER_BATCH = 2048


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the near-duplicate ``component_id`` for each row of ``docs``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set contains its
    distinct n-grams of ``width`` words, or a single shingle if it has fewer words. Two documents are
    linked if their Jaccard similarity is at least ``threshold``, and ``component_id`` is the smallest
    id in the connected component. ``count_links`` adds ``n_links``, the number of other documents linked
    to each one. Its cost is quadratic in the size of a near-duplicate cluster, excluding exact duplicates.

    Null or blank text has an empty set and no links. A row with a null id has no links and no component.
    Rows with the same id are treated as one document, which belongs to the components of all their texts.
    """
    with temporary_workspace(docs.sparkSession) as workspace:
        join_result = _run_similarity_join(docs, threshold, width, workspace)
        clusters = with_component(
            join_result.sets.select("doc_id", "n_shingles"),
            "doc_id",
            join_result.stars,
            "component_id",
        )
        if count_links:
            clusters = lookup(
                clusters, _count_links(join_result, width, workspace), ["doc_id"]
            ).fillna(0, "n_links")
        return stored(clusters)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its cluster (see :func:`cluster_near_duplicates`)."""
    with temporary_workspace(docs.sparkSession) as workspace:
        duplicate_ids = stored(
            _run_similarity_join(docs, threshold, width, workspace)
            .stars.select("node")
            .toDF("doc_id")
        )
    return join_findings(docs, duplicate_ids, "doc_id", _exclude_docs)


def build_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text and the offsets that delimit the texts."""
    words = texts.tokens(NOT_SPACE)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(words.bounds[-1] + width * (len(texts) + 1), np.uint64)
    padded[np.arange(words.bounds[-1]) + width * segment_ids(words.bounds)] = (
        texts.caseless_hashes(words)
    )
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded[offset : offset + len(window_hashes)]
        )

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingles = hash_integers(
        window_hashes[
            concat_ranges(words.bounds[:-1] + width * np.arange(len(texts)), n_windows)
        ]
    )
    bounds = lengths_to_bounds(n_windows)
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_first_occurrence = is_segment_start(bounds) | (shingles != np.roll(shingles, 1))
    return shingles[is_first_occurrence], lengths_to_bounds(
        segment_sums(is_first_occurrence, bounds)
    )


class _SimilarityJoinResult(NamedTuple):
    threshold: Fraction
    docs: DataFrame
    sets: DataFrame
    equals: DataFrame
    connected: DataFrame
    stars: DataFrame


def _run_similarity_join(
    docs: DataFrame, threshold: float, width: int, workspace: Workspace
) -> _SimilarityJoinResult:
    rational_threshold = Fraction(threshold).limit_denominator(10_000)
    scheme = PartEnum(rational_threshold)
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))

    def summarise_shingle_sets(texts: Texts) -> tuple:
        packed_sets = _encode_shingle_sets(texts, width)
        sizes = np.array([len(shingles) // 8 for shingles in packed_sets])
        return (
            sizes,
            list(map(xxhash.xxh3_128_digest, packed_sets)),
            scheme.n_signatures(sizes),
            *scheme.n_shared(sizes),
        )

    def generate_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, texts in iter_chunks(batches, 2 * CHUNK_BYTES):
            row_indices, signatures = scheme.sign(*build_shingle_sets(texts, width))
            yield rows["doc_id"].to_numpy()[row_indices], signatures

    summaries = workspace.store(
        annotate(docs, summarise_shingle_sets, _SUMMARY_SCHEMA, keep_text=False)
    )
    valid_summaries = summaries.filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    ).withColumnRenamed("doc_id", "node")
    exact_links = workspace.store(_link_identical_sets(valid_summaries))
    exact_duplicates = workspace.store(
        exact_links.select("node").join(
            exact_links.filter("node = parent"), "node", "left_anti"
        )
    )
    docs_with_id = docs.dropna(subset="doc_id")
    n_signatures = summaries.agg(F.sum("n_signatures")).first()[0] or 0
    if fits_corpus_broadcast(exact_duplicates):
        deduplicated_docs = docs_with_id.join(
            broadcast(exact_duplicates.toDF("doc_id")), "doc_id", "left_anti"
        )
        collisions = shared_signatures(
            deduplicated_docs, generate_signatures, n_signatures
        )
    else:
        # Computing signatures for the duplicates is cheaper than shuffling all texts to filter them out.
        collisions = shared_signatures(
            docs_with_id, generate_signatures, n_signatures
        ).join(exact_duplicates, "node", "left_anti")

    candidate_links = workspace.store(
        _find_candidate_links(workspace.store(collisions), valid_summaries)
    )
    candidate_components = get_component_members(
        connected_components(candidate_links, workspace), "node"
    )
    members = split_large_neighbourhoods(
        candidate_components,
        get_component_members(candidate_links, "node").toDF("node", "bucket"),
        workspace,
    )
    verified_links = find_linked_components(
        _with_shingle_sets(members, docs, width),
        lambda tile: _components_from_adjacency(
            _build_adjacency_matrix(tile, rational_threshold)
        ),
        workspace,
    )
    components = connected_components(
        verified_links.union(exact_links.filter("node != parent")), workspace
    )
    return _SimilarityJoinResult(
        rational_threshold,
        docs,
        summaries,
        exact_links,
        candidate_components,
        components,
    )


def _exclude_docs(docs: DataFrame, surplus: DataFrame) -> DataFrame:
    return docs.join(surplus, docs["doc_id"] == surplus["doc_id"], "left_anti")


def _encode_shingle_sets(texts: Texts, width: int) -> list[bytes]:
    shingles, bounds = build_shingle_sets(texts, width)
    return [
        text_shingles.tobytes() for text_shingles in np.split(shingles, bounds[1:-1])
    ]


def _with_shingle_sets(members: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Join ``members`` to their texts on ``node`` and add each encoded shingle set as ``payload``."""
    docs = docs.withColumnRenamed("doc_id", "node")
    candidates = join_findings(
        docs, members, "node", lambda left, right: left.join(right, "node")
    )
    return annotate(
        candidates,
        lambda texts: [_encode_shingle_sets(texts, width)],
        "payload binary",
        keep_text=False,
    )


def _count_links(
    join_result: _SimilarityJoinResult, width: int, workspace: Workspace
) -> DataFrame:
    """Count links per document, comparing one representative per distinct set, weighted by its document count."""
    representatives = join_result.equals.distinct().toDF("doc_id", "node")
    weights = representatives.groupBy("node").agg(count("*").alias("weight"))
    members = _with_shingle_sets(join_result.connected, join_result.docs, width).join(
        weights, "node"
    )
    neighbour_weights = sum_neighbour_weights(
        members,
        partial(_build_adjacency_matrix, threshold=join_result.threshold),
        workspace,
    )
    by_document = lookup(
        representatives, weights.union(neighbour_weights), ["node"]
    ).groupBy("doc_id")
    return by_document.agg((F.max("weight") - 1).alias("n_links"))


def _link_identical_sets(summaries: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``parent``, the smallest node with an identical shingle set."""
    representatives = summaries.groupBy("digest").agg(F.min("node").alias("parent"))
    return lookup(summaries, representatives, ["digest"], "inner").select(
        "node", "parent"
    )


def _find_candidate_links(collisions: DataFrame, summaries: DataFrame) -> DataFrame:
    """For each signature that passes a document's prefix filter, link it to the smallest node with that signature.

    Similar documents share at least ``n_shared`` signatures. All documents rank signatures in the same
    order, so the rarest shared signature is not among the ``n_shared - 1`` most frequent of either document.
    """
    signature_stats = collisions.groupBy("signature").agg(
        count("*").alias("n_holders"), F.min("node").alias("parent")
    )
    side = col("signature").bitwiseAND(1).alias("side")
    signature_counts = (
        lookup(collisions, signature_stats, ["signature"], "inner")
        .groupBy("node", side, "n_holders", "parent")
        .count()
    )
    frequency_window = Window.partitionBy("node", "side").orderBy(
        desc("n_holders"), desc("parent")
    )
    return (
        signature_counts.withColumn("rank", F.sum("count").over(frequency_window))
        .join(summaries.select("node", "n_shared_0", "n_shared_1").distinct(), "node")
        .filter("node != parent AND rank >= IF(side = 0, n_shared_0, n_shared_1)")
        .select("node", "parent")
        .distinct()
    )


def _components_from_adjacency(adjacency: np.ndarray) -> list[int]:
    return label_components(len(adjacency), *np.nonzero(np.triu(adjacency, 1))).tolist()


def _build_adjacency_matrix(
    packed_sets: list[bytes], threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the pairs that meet ``threshold``, using matrix products for intersection sizes."""
    n_sets = len(packed_sets)
    sizes = np.array([len(packed) // 8 for packed in packed_sets])
    shingles = np.frombuffer(b"".join(packed_sets), np.uint64)
    order = np.argsort(shingles)
    is_first_occurrence = np.append(True, np.diff(shingles[order]) != 0)
    is_shared = ~(is_first_occurrence & np.roll(is_first_occurrence, -1))
    set_indices = segment_ids(lengths_to_bounds(sizes))[order[is_shared]]
    shingle_indices = np.cumsum(is_first_occurrence[is_shared]) - 1

    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
    split_points = np.flatnonzero(np.diff(shingle_indices // _SHINGLES_PER_BATCH)) + 1
    for rows, columns in zip(
        np.split(set_indices, split_points),
        np.split(shingle_indices % _SHINGLES_PER_BATCH, split_points),
    ):
        incidence = np.zeros((n_sets, columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return (
        intersection_sizes * threshold.denominator
        >= (sizes[:, None] + sizes - intersection_sizes) * threshold.numerator
    )
