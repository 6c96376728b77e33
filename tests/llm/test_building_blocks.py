"""Test the task-local algorithms and distributed helpers against brute-force implementations."""

import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, sequence

from stockweave.llm import collisions
from stockweave.llm.arrays import (
    lengths_to_bounds,
    is_segment_start,
    concat_ranges,
    hash_integers,
    hash_slices,
)
from stockweave.llm.components import (
    LINK_SCHEMA,
    LINKS_PER_TASK_SETTING,
    connected_components,
)
from stockweave.llm.crf import forward_backward
from stockweave.llm.edit_distance import edit_distance, is_similar
from stockweave.llm.fitting import aggregate_count_tables
from stockweave.llm.fm_index import FmIndex
from stockweave.llm.partenum import PartEnum
from stockweave.llm.simhash import compute_fingerprints
from stockweave.llm.viterbi import viterbi_decode
from stockweave.llm.workspace import (
    BROADCAST_SETTING,
    Workspace,
    fits_corpus_broadcast,
    temporary_workspace,
)
from stockweave.sources.files import Folder
from tests.llm.support import compute_connected_components
from tests.support import collect_sorted_rows

PROPERTY_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
SYMBOL_LISTS = st.lists(st.integers(1, 3), max_size=80)


@PROPERTY_SETTINGS
@given(
    st.lists(
        st.binary(max_size=30)
        | st.sampled_from([b"", b"\0", b"\0" * 8, b"\0" * 9, b"a" * 16]),
        min_size=1,
    )
)
def test_slice_hashes_match_only_for_equal_slices(slices):
    bounds = lengths_to_bounds([len(byte_slice) for byte_slice in slices])
    hashes = hash_slices(b"".join(slices), bounds[:-1], bounds[1:]).tolist()
    assert len(set(hashes)) == len(set(slices)) == len(set(zip(hashes, slices)))


@PROPERTY_SETTINGS
@given(SYMBOL_LISTS, SYMBOL_LISTS, st.sampled_from([1, 7, 8192]))
def test_edit_distance_matches_full_dp_table(left, right, strip_size):
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_symbol != right_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    assert edit_distance(left, right, strip_size) == row[-1]
    assert is_similar(left, right, 0.5) == (2 * row[-1] <= max(len(left), len(right)))


@PROPERTY_SETTINGS
@given(
    SYMBOL_LISTS,
    st.lists(st.integers(0, 3), min_size=1, max_size=4),
    st.sampled_from([1, 5, 16]),
)
def test_fm_index_locates_every_occurrence(text, phrase, sample_interval):
    index = FmIndex(np.array(text, np.int64), sample_interval)
    query = np.array([symbol if symbol in text else 0 for symbol in phrase])
    positions = index.locate(
        concat_ranges(*index.search(query, np.array([0]), np.array([len(phrase)])))
    )
    assert sorted(positions) == [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("penalty", [0, 3, 500])
def test_viterbi_finds_optimal_path_for_each_sequence(penalty):
    rng = np.random.default_rng(penalty)
    bounds = lengths_to_bounds([1, 0, 63, 64, 700, 2, 129])
    scores = rng.integers(-4, 1, (bounds[-1], 3)).astype(float)
    transitions = rng.integers(-1, 1, (3, 3)) - penalty * (1 - np.eye(3))
    states = viterbi_decode(scores, transitions, is_segment_start(bounds))
    for emissions, path in zip(
        np.split(scores, bounds[1:-1]), np.split(states, bounds[1:-1])
    ):
        if len(emissions):
            best_scores = emissions[0]
            for emission in emissions[1:]:
                best_scores = (best_scores[:, None] + transitions).max(
                    axis=0
                ) + emission
            assert (
                emissions[np.arange(len(path)), path].sum()
                + transitions[path[:-1], path[1:]].sum()
                == best_scores.max()
            )


def test_crf_posteriors_match_sum_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 1, 3])
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    expected_transitions = np.zeros((3, 3))
    for tokens in np.split(np.arange(8), lengths_to_bounds(lengths)[1:-1]):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        weights = np.exp(
            scores[tokens, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[tokens, path] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, transitions, lengths),
        (marginals, expected_transitions),
    ):
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("parts, omitted", [(3, 1), (5, 2)])
def test_similar_sets_share_guaranteed_number_of_signatures(threshold, parts, omitted):
    scheme = PartEnum(threshold, parts, omitted)
    rng = random.Random(3)
    for n_common in range(1, 400):
        union = hash_integers(np.arange(int(n_common / threshold)), seed=n_common)
        n_left_only = rng.choice([0, rng.randint(0, len(union) - n_common)])
        sets = union[: n_left_only + n_common], union[n_left_only:]
        sizes = np.array([len(elements) for elements in sets])
        set_ids, signatures = scheme.sign(
            np.concatenate(sets), lengths_to_bounds(sizes)
        )
        assert np.bincount(set_ids).tolist() == scheme.n_signatures(sizes).tolist()
        shared, min_shared = np.intersect1d(
            signatures[set_ids == 0], signatures[set_ids == 1]
        ), scheme.n_shared(sizes)
        assert any(
            0 < min(min_shared[side])
            and max(min_shared[side]) <= sum(shared & 1 == side)
            for side in (0, 1)
        )


def test_simhash_distance_reflects_word_overlap():
    word_hashes = hash_integers(np.arange(2000))
    sets = [
        word_hashes[:1000],
        word_hashes[:1000][::-1],
        word_hashes[10:1010],
        word_hashes[1000:],
    ]
    fingerprints = compute_fingerprints(
        np.concatenate(sets),
        np.full(4000, 6),
        lengths_to_bounds([1000] * 4),
        n_blocks=8,
    )
    reordered, edited, unrelated = np.bitwise_count(
        fingerprints[1:] ^ fingerprints[0]
    ).sum(axis=1)
    assert reordered == 0 < edited < 30 and 100 < unrelated < 156


@pytest.mark.parametrize("links_per_task", ["1000", "25"])
def test_connected_components_of_path_and_star_graphs(spark, configure, links_per_task):
    configure({LINKS_PER_TASK_SETTING: links_per_task})
    nodes = random.Random(2).sample(range(-500, 500), 200)
    path = zip(nodes[:79], nodes[1:80])
    star = [(node, nodes[80]) for node in nodes[80:160]]
    edges = [*path, *star, *zip(nodes[160:], nodes[180:])]
    random.Random(2).shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, LINK_SCHEMA), Workspace(spark)
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair
        for pair in compute_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_shared_signatures_returns_all_repeated_signatures(spark, monkeypatch):
    monkeypatch.setattr(collisions, "SIGNATURES_PER_SLICE", 100)
    rng = random.Random(4)
    rows = [
        (rng.randint(-(2**63), 2**63 - 1), rng.choice([7, rng.randint(-900, 900)]))
        for _ in range(1500)
    ]

    def sign(batches):
        return (
            (batch["node"].to_numpy(), batch["signature"].to_numpy().view("uint64"))
            for batch in batches
        )

    shared_df = collisions.shared_signatures(
        spark.createDataFrame(rows, "node long, signature long"), sign, len(rows)
    )
    signatures = [signature for _, signature in rows]
    assert collect_sorted_rows(shared_df) == sorted(
        row for row in rows if signatures.count(row[1]) > 1
    )


def test_count_tables_are_summed_across_partitions(spark):
    def count_partition(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return {
            "seen": np.bincount(ids % 9000, minlength=9000),
            "negative": np.array([-ids.sum()]),
        }

    totals = aggregate_count_tables(spark.range(0, 18_000, 1, 5), count_partition)
    assert totals["seen"].tolist() == [2] * 9000 and totals["negative"].tolist() == [
        -sum(range(18_000))
    ]


def test_broadcast_check_uses_measured_size(spark, configure):
    configure({BROADCAST_SETTING: "1000"})
    assert fits_corpus_broadcast(spark.range(50)) and not fits_corpus_broadcast(
        spark.range(100)
    )
    assert not fits_corpus_broadcast(
        spark.range(1).select(sequence(lit(1), lit(500)).alias("numbers"))
    )
    assert not fits_corpus_broadcast(
        spark.range(1).select(lit("x" * 2000).alias("text"))
    )


def test_temporary_workspace_is_cleaned_up_on_exit(spark):
    with temporary_workspace(spark) as workspace:
        assert workspace.store(spark.range(3)).count() == 3
        assert workspace.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Folder(spark, workspace.path).names("*") == []
