"""Test mixing sources according to their target weights."""

import random
from collections import Counter
from itertools import cycle

import pytest

from stockweave.llm.mixing import mix_sources, plan_mix
from tests.llm.support import HUGE_CORPUS_CONF, EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, source string, text string"
SOURCES = ["", "B", "a", "a10", "a2", "wordless", "￮", "😀", None]


def corpus():
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [3, 30, 8, 1, 12, 2, 20, 9, 15], k=3000)
    return [
        (i, source, "word\t" * rng.randint(0, 30) * (source != "wordless"))
        for i, source in enumerate(sources)
    ]


def compute_expected_targets(sizes, weights, total_budget, max_repeats):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget_per_weight = (total_budget - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


@pytest.mark.parametrize("settings", [{}, HUGE_CORPUS_CONF])
def test_targets_are_capped_redistributed_and_met(spark, configure, settings):
    configure(settings)
    plan_rows = plan_mix(
        spark.createDataFrame(corpus(), SCHEMA), (5, 2, 1), budget=1.5, max_repeats=2
    ).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        source_sizes[row.source] += len(row.text.split())
        sampled_sizes[row.source] += row.size * row.copies
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 2
        )
    targets = compute_expected_targets(
        source_sizes,
        dict(zip(SOURCES, cycle((5, 2, 1)))),
        1.5 * source_sizes.total(),
        2,
    )
    assert (
        len(plan_rows) == 3000
        and {row.source: row.source_size for row in plan_rows} == source_sizes
    )
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_mix_is_independent_of_partitioning(spark):
    docs_df = spark.createDataFrame(corpus(), SCHEMA)
    weights = {"B": 1, "a": 2, None: 1.5}
    mixed_rows = collect_sorted_rows(
        mix_sources(docs_df, weights), "doc_id", "copy", "source"
    )
    plan_rows = plan_mix(docs_df.repartition(7), weights).collect()
    assert mixed_rows == sorted(
        (row.doc_id, copy_index, row.source)
        for row in plan_rows
        for copy_index in range(row.copies)
    )
    assert {source for _, _, source in mixed_rows} == set(weights)
    assert mixed_rows != collect_sorted_rows(
        mix_sources(docs_df, weights, seed=1), "doc_id", "copy", "source"
    )


def test_edge_case_rows_with_budget_exceeding_all_caps(spark):
    rows = [(None, None, text) for text in EDGE_CASE_TEXTS] + [(1, "twice", "a b")] * 2
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "target", "rate"
    )
    plan_df = plan_mix(docs_df, (1,), budget=5, max_repeats=2)
    assert collect_sorted_rows(plan_df, "size", "copies", "plan") == [
        (size, 2, "extra") for size in (0, 0, 0, 1, 2, 2, 3, 4, 150_000)
    ]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_distinct_texts_with_same_id_are_sampled_individually(spark, doc_id):
    docs_df = spark.createDataFrame(
        [(doc_id, "web", f"text {i}") for i in range(2000)], SCHEMA
    )
    assert mix_sources(docs_df, (1,), budget=0.5).count() == pytest.approx(
        1000, rel=0.02
    )


@pytest.mark.parametrize(
    "weights, budget", [((), 1), ((1, -1), 1), ({"web": float("nan")}, 1), ((1,), -1)]
)
def test_rejects_invalid_weights_or_budget(spark, weights, budget):
    with pytest.raises(ValueError, match="a mix needs weights"):
        plan_mix(spark.createDataFrame([], SCHEMA), weights, budget)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), (1,)).collect() == []
