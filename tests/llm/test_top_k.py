"""Tests for exact top-k inner product search against a brute-force reference."""

import random

import numpy as np
import pytest

from stockweave.llm.top_k import SortedLists, quantize_embeddings, top_inner_products
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "largest, block_components", [(1, 10**6), (2, 100), (1000, 400)]
)
def test_matches_brute_force_with_ties_and_ragged_vectors(
    spark, largest, block_components
):
    rng = random.Random(largest)
    values = range(-largest, largest + 1)
    rows = [
        (vec_id, rng.choices(values, k=rng.choice([0, 3, 5, 5])))
        for vec_id in range(-90, 300)
    ]
    queries_df, candidates_df = (
        add_conflicting_columns(spark.createDataFrame(subset, VECTORS_SCHEMA), "score")
        for subset in (rows[::7], rows)
    )
    result_df = top_inner_products(queries_df, candidates_df, 5, block_components)
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_top_k(rows[::7], rows, 5)
    )


def test_search_terminates_early_on_score_bound():
    vectors = np.random.default_rng(1).normal(0, 1000, (20_000, 3)).astype(np.int64)
    query = np.array([3, -2, 1])
    top_indices, _, depth = SortedLists(vectors).top(
        query, 5, np.zeros(len(vectors), bool)
    )
    assert (
        top_indices.tolist() == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
        and depth < 600
    )


def test_quantization_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.999, -0.001]),
        (2, None),
        (3, [1.0, None]),
        (4, [float("nan")]),
        (5, [float("-inf")]),
        (6, []),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert collect_sorted_rows(quantize_embeddings(embeddings_df)) == [
        (1, [255, -1]),
        (6, []),
    ]


def test_handles_nulls_duplicates_and_int64_overflow(spark):
    rows = [
        (1, [2**40]),
        (2, [2**40]),
        (3, [5]),
        (3, [4]),
        (3, [4]),
        (4, None),
        (None, [9]),
        (5, [None, 1]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, k=5)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 5 * 2**40),
        (1, 3, 3, 2**42),
        (1, 4, 3, 2**42),
        (1, 5, 5, 0),
    ]


@pytest.mark.parametrize("block_components", [4, 10**6])
def test_search_includes_all_vectors_with_duplicate_ids(spark, block_components):
    rows = [
        (1, [1, 0]),
        (1, [0, 1]),
        (2, [1, 1]),
        (2, [9, 2]),
        (3, [5, 7]),
        (4, [3, 3]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id = 1"), vectors_df, 3, block_components
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 2, 9), (1, 2, 3, 7), (1, 3, 3, 5)]


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    assert [
        top_inner_products(*tables, k=5).count()
        for tables in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]
