"""Tests that compare the generic operators with brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql.functions import asc, col, desc, expr, lit, spark_partition_id

from stockweave.operators.as_of import as_of_join
from stockweave.operators.components import connected_components
from stockweave.operators.frequent_pairs import frequent_pairs
from stockweave.operators.joins import fits_broadcast
from stockweave.operators.queues import match_fifo
from stockweave.operators.running import (
    key_total,
    last_before,
    sum_before,
    with_running_aggregates,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def seven_ranges(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


def test_running_total_is_exact_across_range_partitions(spark, seven_ranges):
    rng = Random(1)
    rows = sorted(
        ((n, rng.choice([5, 5, 5, n])) for n in range(300)),
        key=lambda row: (-row[1], row[0]),
    )
    totals = list(accumulate(amount for _, amount in rows))

    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "id int, amount int")
    amount = col("amount")
    aggregates = {
        "n_before": sum_before(lit(1)),
        "before": sum_before(amount),
        "total": key_total(amount),
    }
    result = with_running_aggregates(
        shuffled, [], [desc("amount"), asc("id")], split=True, **aggregates
    )
    assert result.select(spark_partition_id()).distinct().count() == 7
    assert_same_rows(
        result.collect(),
        [(*row, n, totals[n] - row[1], totals[-1]) for n, row in enumerate(rows)],
    )


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_match_with_and_without_key_splitting(
    spark, seven_ranges, split
):
    rng = Random(6)
    keys = [rng.choice(["hot", "hot", None, f"key {n % 40}"]) for n in range(600)]
    rows = [
        (key, n, None if 100 < n < 500 and key == "hot" else rng.choice([None, -3, n]))
        for n, key in enumerate(keys)
    ]
    expected = []
    for key, position, value in rows:
        values = {n: v for k, n, v in rows if k == key and v is not None}
        preceding = [v for n, v in values.items() if n < position]
        total = sum(values.values()) if values else None
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                preceding[-1] if preceding else None,
                total,
            )
        )

    value = col("value")
    aggregates = {
        "before": sum_before(value),
        "last": last_before(value),
        "total": key_total(value),
    }
    shuffled = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, place int, value int"
    )
    assert_same_rows(
        with_running_aggregates(
            shuffled, ["key"], [asc("place")], split, **aggregates
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("2k", True), ("1KB", False), ("1240b", True), ("-1", False)],
)
def test_fits_broadcast_uses_session_threshold(spark, configure, threshold, fits):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert fits_broadcast(spark.range(10).withColumn("text", lit("é" * 50))) == fits


@pytest.mark.parametrize(
    "short_history", [0, 5, 32], ids=["timeline", "both", "lookup"]
)
def test_as_of_join_matches_latest_change_at_or_before_each_event(
    spark, seven_ranges, short_history
):
    rng = Random(2)
    timestamps = [datetime(2026, 4, 1) + timedelta(hours=6 * n) for n in range(40)]
    changes = [
        (key, ts, rng.randrange(100))
        for key in range(1, 6)
        for ts in rng.sample(timestamps, 2 * key)
    ]
    changes += [(1, None, -1), (6, None, -6)]
    events = [(key, ts) for key in range(7) for ts in timestamps] * 2

    def get_value_as_of(key, event_ts):
        history = [
            (ts or datetime.min, value)
            for k, ts, value in changes
            if k == key and (ts or event_ts) <= event_ts
        ]
        return max(history)[1] if history else None

    result = as_of_join(
        spark.createDataFrame(events, "key int, at timestamp_ntz"),
        spark.createDataFrame(changes, "key int, at timestamp_ntz, price int"),
        key="key",
        time="at",
        value="price",
        short_history=short_history,
    )
    assert_same_rows(
        result.collect(), [(*event, get_value_as_of(*event)) for event in events]
    )


@pytest.mark.parametrize("split", [False, True])
def test_match_fifo_equals_unit_by_unit_matching(spark, seven_ranges, split):
    rng = Random(3)
    demands, supplies = (
        [
            (key, n, rng.randint(1, 4))
            for key in range(30)
            for n in range(rng.randrange(6))
        ]
        for _ in range(2)
    )

    def expand_units(queue, key):
        return [n for k, n, quantity in queue if k == key for _ in range(quantity)]

    expected = Counter(
        (key, *pair)
        for key in range(30)
        for pair in zip(expand_units(demands, key), expand_units(supplies, key))
    )
    result = match_fifo(
        spark.createDataFrame(demands, "key int, taker int, units int"),
        spark.createDataFrame(supplies, "key int, lot int, units int"),
        ["key"],
        [asc("taker")],
        [asc("lot")],
        "units",
        split,
    )
    assert_same_rows(
        result.collect(),
        [(*match_key, quantity) for match_key, quantity in expected.items()],
    )


def test_connected_components_are_computed_per_graph(spark, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
            "spark.sql.execution.arrow.maxBytesPerBatch": "60",
        }
    )
    rng = Random(4)
    edges = [
        (graph, rng.randrange(30), rng.randrange(30))
        for graph in range(12)
        for _ in range(3 * graph)
    ]
    components = {
        (graph, node): {node} for graph, *endpoints in edges for node in endpoints
    }
    for graph, src, dst in edges:
        merged = components[graph, src] | components[graph, dst]
        components.update({(graph, node): merged for node in merged})

    result = connected_components(
        spark.createDataFrame(edges, "graph int, a int, b int"), "graph", ("a", "b")
    )
    assert_same_rows(
        result.collect(),
        [
            (*node, min(component), len(component))
            for node, component in components.items()
        ],
    )


@pytest.mark.parametrize(("min_baskets", "block_size"), [(1, 4), (3, 2), (5, 6)])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets, block_size):
    rng = Random(5)
    sizes = [1, 3, 6, 15, 50]
    basket_items = [
        (basket, int(rng.triangular(0, 60, 0)))
        for basket in range(40)
        for _ in range(rng.choice(sizes))
    ]
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    support = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, support[a], support[b], n * len(baskets) / (support[a] * support[b]))
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]

    df = spark.createDataFrame(
        [*basket_items, (None, 1), (99, None)], "basket int, item int"
    )
    assert_same_rows(frequent_pairs(df, min_baskets, block_size).collect(), expected)


def test_large_baskets_are_counted_without_pair_explosion(spark):
    large_baskets = spark.range(400_000).select(
        (col("id") % 2).alias("basket"), expr("id div 2").alias("item")
    )
    small_baskets = spark.createDataFrame(
        [(basket, item) for basket in (2, 3, 4) for item in (7, 8)],
        large_baskets.schema,
    )
    assert collect_sorted_rows(
        frequent_pairs(large_baskets.union(small_baskets), min_baskets=5)
    ) == [(7, 8, 5, 5, 5, 1.0)]
