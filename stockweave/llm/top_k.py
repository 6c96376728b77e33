"""Exact maximum inner product search with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates and queries are partitioned into blocks, and a task processes one block of each. It sorts
the candidates along every dimension and scans those lists best first, scoring each candidate it
encounters. The inner product with the values at the current depth is an upper bound on the score
of any unseen candidate, so the scan stops once that bound is below the k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from stockweave.llm.arrays import lengths_to_bounds, segment_ids, concat_ranges
from stockweave.llm.workspace import Workspace

BLOCK_COMPONENTS = 2**19

_LONG = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, computed elementwise as ``floor(embedding * scale)``.

    Embeddings that are null or contain a null, NaN or infinity are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(scale * x.cast("double")))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches a candidate with its own
    id, ties go to the smaller id, and all candidates are returned if there are fewer than ``k``.
    Rows with a null id or vector are ignored. Candidates are not deduplicated, so a duplicate id can be
    returned several times, and queries with the same id share one ranking of their combined hits.
    Missing and null components are treated as 0. Scores that overflow 64 bits are clamped to the long range.
    """
    workspace = Workspace(queries.sparkSession)
    queries, candidates = (
        workspace.store(_prepare_vectors(df)) for df in (queries, candidates)
    )
    n_queries, n_dimensions = queries.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    block_rows = max(block_components // n_dimensions, 1)
    n_query_blocks, n_candidate_blocks = (
        max(math.ceil(n_rows / block_rows), 1)
        for n_rows in (n_queries, candidates.count())
    )

    def group_by_tile(
        df: DataFrame,
        block_axis: str,
        n_blocks: int,
        replica_axis: str,
        n_replicas: int,
    ) -> GroupedData:
        replica_idx = explode(sequence(lit(0), lit(n_replicas - 1)))
        blocked_df = df.withColumn(
            block_axis, pmod(xxhash64("slot"), lit(n_blocks)).cast("int")
        )
        return blocked_df.withColumn(replica_axis, replica_idx).groupBy("row", "column")

    query_tiles = group_by_tile(
        queries, "row", n_query_blocks, "column", n_candidate_blocks
    )
    hits = query_tiles.cogroup(
        group_by_tile(candidates, "column", n_candidate_blocks, "row", n_query_blocks)
    ).applyInArrow(
        lambda left, right: _search_tile(left, right, n_dimensions, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """The row indices of a matrix, sorted by each column in both descending and ascending order."""

    def __init__(self, vectors: np.ndarray):
        ascending = np.argsort(vectors.T, axis=1)
        self._vectors = vectors
        self._lists = np.concatenate([ascending[:, ::-1], ascending])
        self._largest = np.abs(vectors.astype(np.float64)).max(axis=0, initial=0)

    def top(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` rows not ``excluded``, their scores and the scan depth. Ties go to the lower index."""
        dimensions = np.arange(len(query))
        list_indices = dimensions + len(query) * (query < 0)
        if np.abs(query.astype(np.float64)) @ self._largest > _LONG.max / 2:
            query = query.astype(object)

        unseen, depth = ~excluded, 0
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0, query.dtype)
        while unseen.any():
            scanned_rows = self._lists[list_indices, depth : 2 * depth + 4]
            depth += scanned_rows.shape[1]
            is_scanned = np.zeros_like(unseen)
            is_scanned[scanned_rows] = True
            new_rows = np.flatnonzero(is_scanned & unseen)
            unseen[new_rows] = False

            new_scores = self._vectors.take(new_rows, axis=0) @ query
            eligible = new_scores >= scores[-1] if len(top_rows) == k else slice(None)
            top_rows = np.append(top_rows, new_rows[eligible])
            scores = np.append(scores, new_scores[eligible])
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows, scores = top_rows[order], scores[order]
            # Compare strictly: if the bound equals the k-th score, an unseen row could still win the tie-break.
            if (
                len(top_rows) == k
                and self._vectors[scanned_rows[:, -1], dimensions] @ query < scores[-1]
            ):
                break
        return top_rows, np.clip(scores, _LONG.min, _LONG.max).astype(np.int64), depth


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop rows with a null id or vector, and add a unique ``slot`` that spreads even duplicates across blocks."""
    valid_df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    return valid_df.withColumn("slot", monotonically_increasing_id())


def _to_matrix(table: pa.Table, n_dimensions: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    row = segment_ids(lengths_to_bounds(lengths))
    dimension = concat_ranges(0, lengths)
    matrix = np.zeros((len(table), n_dimensions), np.int64)
    in_bounds = dimension < n_dimensions
    matrix[row[in_bounds], dimension[in_bounds]] = (
        vectors.flatten().fill_null(0).to_numpy()[in_bounds]
    )
    return matrix


def _search_tile(
    queries: pa.Table, candidates: pa.Table, n_dimensions: int, k: int
) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates) and k > 0:
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        sorted_lists = SortedLists(_to_matrix(candidates, n_dimensions))
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), _to_matrix(queries, n_dimensions)
        ):
            rows, scores, _ = sorted_lists.top(query, k, excluded=ids == query_id)
            hits.append(np.stack([np.full(len(rows), query_id), ids[rows], scores]))
    return pa.table(list(np.hstack(hits)), schema=_HITS_SCHEMA)
