"""Alternatives to the two-pass allocation.

:func:`allocate_iteratively` and :func:`allocate_exact_greedy` leave no demand unmet while a store's pools still have
stock. :func:`allocate_fair_share` spreads a shortage across all stores instead of leaving the smallest unserved.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import date
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from stockweave.allocation.inputs import (
    PAIR_PARTITION_KEYS,
    POOL_PARTITION_KEYS,
    EDGE_KEYS,
    PRODUCT_COLUMN,
    PlanningInputs,
)
from stockweave.allocation.network import build_supply_edges
from stockweave.allocation.two_pass import (
    is_servable,
    pool_preference_order,
    pool_preference_window,
    allocate_from_budget,
    allocate_servable_edges,
    store_priority_order,
    with_priority,
)
from stockweave.functions.numeric import (
    clamp_non_negative,
    ceil_divide,
    exclusive_running_sum,
)
from stockweave.operators.hot_keys import find_keys_above_limit, get_row_limit
from stockweave.operators.joins import broadcast_if_small, lookup
from stockweave.operators.rows import union_all
from stockweave.operators.running import key_total, sum_before, with_running_aggregates
from stockweave.sources.scratch import reliable_checkpoint

log = logging.getLogger(__name__)

# Sequential allocation may exceed the row limit by this factor: it takes one pass, while fixed-point iteration takes many.
SEQUENTIAL_SKEW_FACTOR = 20


def allocate_fair_share(inputs: PlanningInputs, run_date: date) -> DataFrame:
    """Allocate each pool pro rata to its stores' demand, including the two-pass result for comparison.

    Rounding is applied to running totals rather than individual shares, so an oversubscribed pool
    allocates exactly its stock and each store is less than one unit from its exact share.
    """
    desired = col("desired_alloc")
    stock = col("mh_inventory_qty")
    total_demand = col("asked")
    demand_before = col("mh_demand_before")

    def prorate(cumulative_demand: Column) -> Column:
        return ceil_divide(
            cumulative_demand.cast("decimal(19,0)") * stock, total_demand
        )

    fair_alloc = when(
        total_demand > stock, prorate(demand_before + desired) - prorate(demand_before)
    ).otherwise(desired)
    edges = allocate_servable_edges(inputs, run_date)
    edges = with_running_aggregates(
        edges,
        POOL_PARTITION_KEYS,
        store_priority_order(),
        inputs.has_hot_product,
        asked=key_total(desired),
    )
    return edges.select(
        *EDGE_KEYS,
        desired,
        fair_alloc.alias("fair_alloc"),
        col("final_alloc").alias("two_pass_alloc"),
    )


def allocate_iteratively(inputs: PlanningInputs, run_date: date) -> DataFrame:
    """Repeat the two-pass allocation on unmet demand and remaining stock, accumulating the results.

    An edge is finalized once its pair's demand is met or its pool is exhausted; only active edges
    enter the next round. A pair with demand still unmet has had at least one of its pools exhausted
    in that round, so the number of rounds is bounded by the maximum number of pools per pair.
    """
    split = inputs.has_hot_product
    active_edges = with_priority(
        build_supply_edges(inputs, run_date).filter(is_servable()), split
    ).select(
        *EDGE_KEYS,
        "priority_tier",
        "mh_inventory_qty",
        "requirement",
        col("requirement").alias("unmet"),
        col("mh_inventory_qty").alias("pool_left"),
        lit(None).cast("bigint").alias("first_round_alloc"),
        lit(0).cast("bigint").alias("total_alloc"),
        lit(None).cast("int").alias("last_round"),
    )
    is_active = (col("unmet") > 0) & (col("pool_left") > 0)
    finalized_by_round = []
    for round_number in count(1):
        round_result = reliable_checkpoint(
            _run_allocation_round(active_edges, round_number, split)
        )
        finalized_by_round.append(round_result.filter(~is_active))
        active_edges = round_result.filter(is_active)
        if active_edges.isEmpty():
            break
        if not split:
            active_edges = active_edges.repartition(PRODUCT_COLUMN)
    log.info("all edges were settled after %d respill rounds", len(finalized_by_round))
    return union_all(finalized_by_round).select(
        *EDGE_KEYS, "first_round_alloc", "total_alloc", "last_round"
    )


def _run_allocation_round(
    edges: DataFrame, round_number: int, split: bool
) -> DataFrame:
    unmet = col("unmet")
    remaining_stock = col("pool_left")
    desired = col("ask")
    allocated = col("grant")
    requests = edges.withColumn(
        "ask",
        allocate_from_budget(
            remaining_stock,
            unmet,
            exclusive_running_sum(remaining_stock, pool_preference_window()),
        ),
    )
    return (
        with_running_aggregates(
            requests,
            POOL_PARTITION_KEYS,
            store_priority_order(),
            split,
            asked_before=sum_before(desired),
            asked=key_total(desired),
        )
        .withColumn(
            "grant", allocate_from_budget(desired, remaining_stock, col("asked_before"))
        )
        .withColumns(
            {
                "pool_left": clamp_non_negative(remaining_stock - col("asked")),
                "unmet": unmet
                - F.sum(allocated).over(Window.partitionBy(*PAIR_PARTITION_KEYS)),
                "first_round_alloc": coalesce("first_round_alloc", allocated),
                "total_alloc": col("total_alloc") + allocated,
                "last_round": when(allocated > 0, round_number).otherwise(
                    col("last_round")
                ),
            }
        )
        .select(edges.columns)
    )


def allocate_exact_greedy(inputs: PlanningInputs, run_date: date) -> DataFrame:
    """Allocate each product greedily, one store at a time, including the two-pass result for comparison.

    A store's allocation depends on all preceding stores, which a single window function cannot express.
    Each product's edges are processed sequentially, or by parallel fixed-point iteration for hot products.
    """
    edges = allocate_servable_edges(inputs, run_date).select(
        *EDGE_KEYS, "priority_tier", "mh_inventory_qty", "requirement", "final_alloc"
    )
    if inputs.has_hot_product:
        max_sequential_rows = SEQUENTIAL_SKEW_FACTOR * get_row_limit(edges.sparkSession)
        hot_products = broadcast_if_small(
            reliable_checkpoint(
                find_keys_above_limit(edges, [PRODUCT_COLUMN], max_sequential_rows)
            )
        )
        regular_edges, hot_edges = (
            lookup(edges, hot_products, [PRODUCT_COLUMN], how)
            for how in ("left_anti", "left_semi")
        )
        allocations = [
            _allocate_sequentially(regular_edges),
            _allocate_by_fixed_point(hot_edges),
        ]
    else:
        allocations = [_allocate_sequentially(edges)]
    two_pass_alloc = col("final_alloc").alias("two_pass_alloc")
    return union_all(allocations).select(
        *EDGE_KEYS, "pool_left_before", "greedy_alloc", two_pass_alloc
    )


def _allocate_sequentially(edges: DataFrame) -> DataFrame:
    """Allocate greedily in one pass over each sorted partition, holding one product's pool balances in memory."""
    input_columns = [
        PRODUCT_COLUMN,
        "store_id",
        "mh_id",
        "expiry_bucket",
        "mh_inventory_qty",
        "requirement",
    ]

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_product = current_store = None
        balances, unmet = {}, 0
        for batch in batches:
            columns = [
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in input_columns
            ]
            balances_before, allocations = [], []
            for product, store, warehouse, bucket, stock, requirement in zip(*columns):
                if product != current_product:
                    current_product = product
                    current_store = None
                    balances = {}
                if store != current_store:
                    current_store, unmet = store, requirement
                remaining_stock = balances.get((warehouse, bucket), stock)
                allocated = min(unmet, remaining_stock)
                balances[warehouse, bucket] = remaining_stock - allocated
                unmet -= allocated
                balances_before.append(remaining_stock)
                allocations.append(allocated)
            batch = batch.append_column(
                "pool_left_before", pa.array(balances_before, pa.int64())
            )
            yield batch.append_column("greedy_alloc", pa.array(allocations, pa.int64()))

    result_fields = [
        StructField("pool_left_before", LongType()),
        StructField("greedy_alloc", LongType()),
    ]
    return (
        edges.repartition(PRODUCT_COLUMN)
        .sortWithinPartitions(
            PRODUCT_COLUMN, *store_priority_order(), *pool_preference_order()
        )
        .mapInArrow(allocate_partition, StructType([*edges.schema, *result_fields]))
    )


def _allocate_by_fixed_point(edges: DataFrame) -> DataFrame:
    """Reproduce :func:`_allocate_sequentially` by fixed-point iteration, splitting each pool's stores across tasks.

    Each store's estimate of available stock starts at the full pool. Its resulting demand lowers the estimates
    for later stores, which can only raise their demand on other pools. Each iteration resolves at least the
    next pool to be exhausted, so the estimates converge within as many iterations as a product has pools.
    """
    estimated_stock = col("pool_left_before")
    demand = col("need")
    estimates = edges.withColumn("pool_left_before", col("mh_inventory_qty"))
    while True:
        requests = estimates.withColumn(
            "need",
            clamp_non_negative(
                col("requirement")
                - exclusive_running_sum(estimated_stock, pool_preference_window())
            ),
        )
        with_prior_demand = with_running_aggregates(
            requests,
            POOL_PARTITION_KEYS,
            store_priority_order(),
            split=True,
            needed_before=sum_before(demand),
        )
        updated_stock = clamp_non_negative(
            col("mh_inventory_qty") - col("needed_before")
        )
        if with_prior_demand.filter(updated_stock != estimated_stock).isEmpty():
            return with_prior_demand.select(
                *estimates.columns, least(demand, estimated_stock).alias("greedy_alloc")
            )
        estimates = with_prior_demand.select(
            *edges.columns, updated_stock.alias("pool_left_before")
        )
