"""Warehouse outputs derived from an allocation: transfer lines, pick lists and transfer diffs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stockweave.allocation.inputs import (
    POOL_PARTITION_KEYS,
    PAIR_KEYS,
    POOL_KEYS,
    WAREHOUSE_PRODUCT_KEYS,
)
from stockweave.allocation.supply import (
    EXPIRING,
    LASTING,
    compute_net_lots,
    picking_order,
)
from stockweave.allocation.two_pass import allocate_from_budget, store_priority_order
from stockweave.functions.numeric import flag, sum_or_zero, integer_divide
from stockweave.operators.joins import lookup
from stockweave.operators.queues import match_fifo
from stockweave.operators.rows import union_all
from stockweave.operators.running import key_total, sum_before, with_running_aggregates


def build_transfer_lines(allocation: DataFrame) -> DataFrame:
    """Aggregate positive allocations into one transfer line per warehouse, store and product."""
    allocated_qty = col("final_alloc")
    expiry_bucket = col("expiry_bucket")
    return (
        _filter_allocated_edges(allocation)
        .groupBy("mh_id", *PAIR_KEYS, "run_date")
        .agg(
            sum_or_zero(when(expiry_bucket == EXPIRING, allocated_qty)).alias(
                "in_30_qty"
            ),
            sum_or_zero(when(expiry_bucket == LASTING, allocated_qty)).alias(
                "post_30_qty"
            ),
            F.sum(allocated_qty).alias("transfer_qty"),
        )
        .select(
            "mh_id", *PAIR_KEYS, "in_30_qty", "post_30_qty", "transfer_qty", "run_date"
        )
    )


def build_pick_list(
    allocation: DataFrame, stock_lots: DataFrame, run_date: date, split: bool = False
) -> DataFrame:
    """Match each store's allocation to stock lots, FIFO by picking date with undated lots last."""
    lots = compute_net_lots(stock_lots, run_date).withColumnRenamed(
        "available_qty", "pick_qty"
    )
    orders = _filter_allocated_edges(allocation).select(
        *POOL_KEYS, "store_id", "requirement", col("final_alloc").alias("pick_qty")
    )
    picks = match_fifo(
        orders,
        lots,
        POOL_PARTITION_KEYS,
        store_priority_order(),
        picking_order(),
        "pick_qty",
        split,
    )
    return picks.select(*POOL_KEYS, "store_id", "picking_date", "pick_qty")


def round_to_whole_cases(
    allocation: DataFrame, case_sizes: DataFrame, split: bool = False
) -> DataFrame:
    """Round each allocation to whole cases without exceeding the pool's inventory.

    Allocations are first rounded down. Those with a remainder of at least half a case then get
    one extra case, in descending order of requirement, until the pool runs out. The smallest
    positive case size is used; products without one default to a case size of 1.
    """
    case_size = col("case_size")
    allocated_qty = col("final_alloc")
    min_case_sizes = (
        case_sizes.filter(case_size > 0)
        .groupBy(*WAREHOUSE_PRODUCT_KEYS)
        .agg(F.min(case_size).alias("case_size"))
    )
    allocated_edges = _filter_allocated_edges(allocation).select(
        *POOL_KEYS, "store_id", "requirement", "mh_inventory_qty", allocated_qty
    )
    allocated_edges = lookup(
        allocated_edges, min_case_sizes, WAREHOUSE_PRODUCT_KEYS
    ).fillna(1, "case_size")

    full_cases = integer_divide(allocated_qty, case_size)
    round_up_flag = flag(2 * (allocated_qty % case_size) >= case_size)
    with_totals = with_running_aggregates(
        allocated_edges,
        POOL_PARTITION_KEYS,
        store_priority_order(),
        split,
        given=key_total(full_cases),
        ahead=sum_before(round_up_flag),
    )
    spare_cases = integer_divide(col("mh_inventory_qty"), case_size) - col("given")
    n_cases = full_cases + allocate_from_budget(
        round_up_flag, spare_cases, col("ahead")
    )
    rounded = with_totals.select(
        *POOL_KEYS, "store_id", allocated_qty, case_size, n_cases.alias("n_cases")
    )
    return rounded.withColumn("transfer_qty", col("n_cases") * case_size)


def diff_transfers(old_allocation: DataFrame, new_allocation: DataFrame) -> DataFrame:
    """Return the transfers whose quantity differs between two allocations."""
    transfer_keys = [*PAIR_KEYS, "mh_id"]
    allocations = {"old_qty": old_allocation, "new_qty": new_allocation}
    old_qty = col("old_qty")
    new_qty = col("new_qty")
    return (
        union_all(
            _filter_allocated_edges(df).select(
                *transfer_keys, col("final_alloc").alias(name)
            )
            for name, df in allocations.items()
        )
        .groupBy(*transfer_keys)
        .agg(*[sum_or_zero(name).alias(name) for name in allocations])
        .filter(old_qty != new_qty)
        .withColumn(
            "change_type",
            when(old_qty == 0, "added")
            .when(new_qty == 0, "removed")
            .otherwise("changed"),
        )
    )


def _filter_allocated_edges(allocation: DataFrame) -> DataFrame:
    return allocation.filter(col("final_alloc") > 0)
