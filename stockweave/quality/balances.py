"""Audit of a completed allocation against its planning inputs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    struct,
)

from stockweave.allocation.inputs import EDGE_KEYS, PAIR_KEYS, POOL_KEYS, PlanningInputs
from stockweave.allocation.supply import get_usable_lots
from stockweave.functions.numeric import clamp_non_negative
from stockweave.operators.rows import union_all


def allocation_audit(
    allocation: DataFrame, inputs: PlanningInputs, run_date: date
) -> DataFrame:
    """Validate an allocation and return one row per ``rule`` with counts of checked cases and violations.

    Only the allocation's keys and ``final_alloc`` are used, so the audit also works on allocations
    that were edited manually or planned before the stock changed.
    """
    total_units = F.sum("final_alloc").alias("units")
    allocated_qty = col("units")
    final_allocs = allocation.select(*EDGE_KEYS, "final_alloc")

    edges = final_allocs.groupBy(*EDGE_KEYS).agg(
        count("*").alias("n_rows"), F.min("final_alloc").alias("units")
    )
    pools = union_all(
        [final_allocs, get_usable_lots(inputs.stock_lots, run_date)]
    ).groupBy(*POOL_KEYS)
    is_open = (lower("validation_status") == "open").alias("is_open")
    pairs = union_all(
        [
            final_allocs,
            inputs.base.select(*PAIR_KEYS, lit(True).alias("is_planned")),
            inputs.requirement.select(*PAIR_KEYS, "requirement"),
            inputs.purchase_orders.select(*PAIR_KEYS, is_open),
        ]
    ).groupBy(*PAIR_KEYS)
    return union_all(
        [
            _count_violations(
                edges,
                {
                    "one_row_per_edge": col("n_rows") > 1,
                    "no_negative_grant": allocated_qty < 0,
                },
            ),
            _count_violations(
                pools.agg(total_units, F.sum("available_qty").alias("stock")),
                {"within_pool_stock": allocated_qty > clamp_non_negative("stock")},
            ),
            _count_violations(
                pairs.agg(
                    total_units,
                    *[
                        F.max(name).alias(name)
                        for name in ("is_planned", "requirement", "is_open")
                    ],
                ),
                {
                    "within_requirement": allocated_qty
                    > clamp_non_negative("requirement"),
                    "nothing_while_order_open": col("is_open") & (allocated_qty > 0),
                    "exactly_the_planned_pairs": col("is_planned").isNull()
                    != allocated_qty.isNull(),
                },
            ),
        ]
    )


def _count_violations(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    rule_summaries = [
        struct(
            lit(rule).alias("rule"),
            count("*").alias("n_checked"),
            count_if(is_violation).alias("n_violations"),
        )
        for rule, is_violation in violation_conditions.items()
    ]
    return df.agg(array(*rule_summaries).alias("rules")).select(inline("rules"))
