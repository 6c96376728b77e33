"""Test that all shared signatures are found, regardless of the number of shuffle stages."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length

from stockweave.llm.collisions import (
    FAN_OUT_SETTING,
    SIGNATURES_PER_SLICE,
    shuffle_signatures,
    label_shared_signatures,
    shared_signatures,
)
from tests.support import collect_sorted_rows

N_NODES, N_SLICES, OCCURRENCE_BYTES = 1200, 60, 16


@pytest.fixture
def nodes(spark, configure):
    """Return nodes processed in Arrow batches of three, so that hundreds of batches feed the shuffle."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    return spark.range(N_NODES, numPartitions=4)


def make_signer(*signature_fns):
    def sign(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield np.tile(ids, len(signature_fns)), np.concatenate(
                [fn(ids) for fn in signature_fns]
            ).view(np.uint64)

    return sign


@pytest.mark.parametrize("fan_out", [4, 8, N_SLICES])
def test_each_shared_signature_occurrence_is_returned_once(nodes, configure, fan_out):
    configure({FAN_OUT_SETTING: str(fan_out)})
    signature_fns = (
        lambda n: n * 0,
        lambda n: -1 - n % 1000,
        lambda n: 1 + n % 7,
        lambda n: 10**6 + n,
    )
    occurrences = [(n, fn(n)) for n in range(N_NODES) for fn in signature_fns]
    counts = Counter(signature for _, signature in occurrences)
    shared_df = shared_signatures(
        nodes, make_signer(*signature_fns), N_SLICES * SIGNATURES_PER_SLICE
    )
    assert sorted(collect_sorted_rows(shared_df)) == sorted(
        row for row in occurrences if counts[row[1]] > 1
    )


def test_hot_signature_is_shuffled_to_its_slice_twice_per_sender(nodes, configure):
    configure({FAN_OUT_SETTING: "4"})
    shuffled_df = shuffle_signatures(
        nodes, make_signer(lambda n: n * 0), N_SLICES * SIGNATURES_PER_SLICE
    ).filter("NOT repeats")
    n_slices, n_bytes = shuffled_df.agg(
        count_distinct("slice"), F.sum(length("content"))
    ).first()
    assert (n_slices, n_bytes) == (1, 2 * 4 * OCCURRENCE_BYTES)


@pytest.mark.parametrize("fan_out", [4, 8, N_SLICES])
def test_labels_resolve_to_min_node_of_each_shared_signature(nodes, configure, fan_out):
    configure({FAN_OUT_SETTING: str(fan_out)})
    signature_fns = (
        lambda n: n * 0,
        lambda n: -1 - n % 500,
        lambda n: 1 + n // 7,
        lambda n: 10**6 + n,
    )
    rows = collect_sorted_rows(
        label_shared_signatures(
            nodes, make_signer(*signature_fns), N_SLICES * SIGNATURES_PER_SLICE
        )
    )
    min_node_by_signature = {
        fn(n): n for n in reversed(range(N_NODES)) for fn in signature_fns
    }
    min_node_by_label = {
        label: node
        for node, label, scattered in sorted(rows, reverse=True)
        if scattered
    }
    edges = {
        (node, min_node_by_label[label] if scattered else label)
        for node, label, scattered in rows
    }
    self_loops = {(n, n) for n in range(N_NODES)}
    assert edges | self_loops == {
        (n, min_node_by_signature[fn(n)])
        for n in range(N_NODES)
        for fn in signature_fns
    }
    assert {scattered for *_, scattered in rows} == {False, True}


def test_signature_emitted_for_same_node_by_two_partitions_is_labelled(nodes):
    def sign(batches):
        for batch in batches:
            ids = batch["id"].to_numpy() % (N_NODES - 1)
            yield ids, ids.view(np.uint64)

    assert (
        collect_sorted_rows(label_shared_signatures(nodes, sign, N_NODES))
        == [(0, 0, False)] * 2
    )
