"""Daily two-pass allocation: spread store demand over pools by priority, then allocate pool stock.

Expiring stock is allocated first and, within an expiry bucket, dead stock (which the warehouse no
longer buys). Unmet demand is not retried on other pools; :mod:`stockweave.allocation.refinement` does that.

Each store-product pair and each pool belongs to one product, so a single shuffle by product
normally covers every step. ``split`` handles skew when a product is too large for one task: pairs
are partitioned by their own key and each pool's ordered rows are split into ranges.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, least, lit, when

from stockweave.allocation.inputs import (
    PAIR_PARTITION_KEYS,
    POOL_PARTITION_KEYS,
    PAIR_KEYS,
    PRODUCT_COLUMN,
    PlanningInputs,
)
from stockweave.allocation.network import (
    BUYING,
    ELIGIBILITY_COLUMNS,
    build_supply_edges,
)
from stockweave.allocation.supply import LASTING
from stockweave.functions.numeric import (
    clamp_non_negative,
    flag,
    zero_if_null,
    exclusive_running_sum,
)
from stockweave.operators.running import sum_before, with_running_aggregates


def allocate(inputs: PlanningInputs, run_date: date) -> DataFrame:
    """Allocate warehouse stock, returning every edge with its running balances and a reason code.

    Unservable edges pass through with a null priority tier, so the supply network is
    computed once and no self-join is needed.
    """
    split = inputs.has_hot_product
    allocation = allocate_pool_stock(
        compute_desired_allocation(build_supply_edges(inputs, run_date), split), split
    )
    store_total = F.sum("final_alloc").over(Window.partitionBy(*PAIR_PARTITION_KEYS))
    return allocation.withColumn("store_total_allocated", store_total).select(
        *PAIR_KEYS,
        *ELIGIBILITY_COLUMNS,
        "mh_id",
        "mh_source",
        "mh_pref_rank",
        "mh_type",
        "expiry_bucket",
        "mh_inventory_qty",
        "requirement",
        "priority_tier",
        "store_supply_before",
        "store_supply_cumsum",
        "desired_alloc",
        "mh_demand_before",
        "mh_remaining_before",
        "final_alloc",
        "store_total_allocated",
        clamp_non_negative(col("requirement") - col("store_total_allocated")).alias(
            "store_unmet"
        ),
        _allocation_reason().alias("reason"),
        lit(run_date).alias("run_date"),
    )


def allocate_servable_edges(inputs: PlanningInputs, run_date: date) -> DataFrame:
    """Run both passes on servable edges only, for callers that do not need reason codes."""
    split = inputs.has_hot_product
    return allocate_pool_stock(
        compute_desired_allocation(
            build_supply_edges(inputs, run_date).filter(is_servable()), split
        ),
        split,
    )


def is_servable() -> Column:
    """Check whether an edge links an eligible pair with a positive requirement to a pool with stock."""
    return (
        (col("eligible") == 1)
        & (col("requirement") > 0)
        & (col("mh_inventory_qty") > 0)
    )


def pool_preference_window() -> WindowSpec:
    """Return a window over each pair's pools, ordered by priority tier, then by descending inventory."""
    return Window.partitionBy(*PAIR_PARTITION_KEYS).orderBy(*pool_preference_order())


def pool_preference_order() -> list[Column]:
    """Return the sort order for :func:`pool_preference_window`."""
    return [asc("priority_tier"), desc("mh_inventory_qty"), asc("mh_id")]


def store_priority_order() -> list[Column]:
    """Return the sort order for stores within a pool, largest requirement first."""
    return [desc("requirement"), asc("store_id")]


def allocate_from_budget(
    demand: Column, budget: Column, prior_demand: Column
) -> Column:
    """Cap ``demand`` at the budget left after ``prior_demand``; rows excluded from allocation get 0."""
    return zero_if_null(least(demand, clamp_non_negative(budget - prior_demand)))


def priority_tier() -> Column:
    """Return a servable edge's tier: 1-2 for expiring stock, 3-4 for the rest, with dead stock first in each."""
    tier = (
        1 + 2 * flag(col("expiry_bucket") == LASTING) + flag(col("mh_type") == BUYING)
    )
    return when(is_servable(), tier).alias("priority_tier")


def with_priority(edges: DataFrame, split: bool = False) -> DataFrame:
    """Add the priority tier to the edges, repartitioning by product unless ``split`` is set."""
    return (edges if split else edges.repartition(PRODUCT_COLUMN)).select(
        "*", priority_tier()
    )


def compute_desired_allocation(edges: DataFrame, split: bool = False) -> DataFrame:
    """First pass: compute each pair's demand on each of its pools, ignoring competing stores."""
    stock = when(is_servable(), col("mh_inventory_qty"))
    prior_supply = col("store_supply_before")
    return (
        with_priority(edges, split)
        .withColumn(
            "store_supply_before",
            exclusive_running_sum(stock, pool_preference_window()),
        )
        .withColumns(
            {
                "store_supply_cumsum": prior_supply + stock,
                "desired_alloc": allocate_from_budget(
                    stock, col("requirement"), prior_supply
                ),
            }
        )
    )


def allocate_pool_stock(
    desired_allocation: DataFrame, split: bool = False
) -> DataFrame:
    """Second pass: allocate each pool's available stock to its stores in priority order."""
    demand = col("desired_alloc")
    stock = col("mh_inventory_qty")
    prior_demand = col("mh_demand_before")
    return with_running_aggregates(
        desired_allocation,
        POOL_PARTITION_KEYS,
        store_priority_order(),
        split,
        mh_demand_before=sum_before(demand),
    ).withColumns(
        {
            "mh_demand_before": when(is_servable(), prior_demand),
            "mh_remaining_before": when(
                is_servable(), clamp_non_negative(stock - prior_demand)
            ),
            "final_alloc": allocate_from_budget(demand, stock, prior_demand),
        }
    )


def _allocation_reason() -> Column:
    """Return the first matching reason code for an edge's allocation outcome."""
    desired_qty = col("desired_alloc")
    allocated_qty = col("final_alloc")
    outcome = (
        when(desired_qty == 0, "REQ_MET_BY_HIGHER_PRIORITY_MH")
        .when(allocated_qty == 0, "SUPPLY_EXHAUSTED_BY_OTHER_STORES")
        .when(allocated_qty < desired_qty, "ALLOCATED_SUPPLY_CAPPED")
        .otherwise("ALLOCATED")
    )
    return (
        when(is_servable(), outcome)
        .when(col("eligible") == 0, "SKIP_PO_OPEN")
        .when(col("mh_id").isNull(), "NO_CANDIDATE_MH")
        .when(col("mh_inventory_qty").isNull(), "NO_INVENTORY_IN_MH")
        .otherwise("NO_REQUIREMENT")
    )
