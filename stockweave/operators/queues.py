"""First-in, first-out (FIFO) matching of demand and supply quantities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, least, struct

from stockweave.operators.rows import union_all
from stockweave.operators.running import (
    last_before,
    sum_before,
    with_running_aggregates,
)


def match_fifo(
    demands: DataFrame,
    supplies: DataFrame,
    keys: Sequence[str],
    demand_order: Sequence[Column],
    supply_order: Sequence[Column],
    quantity: str,
    split: bool = False,
) -> DataFrame:
    """Match demands, in order, to the earliest remaining supplies with the same key.

    Returns one row per matched demand and supply, with the matched ``quantity`` and the other
    columns of both sides. Quantities must be positive. Set ``split`` to distribute a hot key
    across multiple tasks.

    A cumulative sum maps each row to an interval of units. Each segment between consecutive start
    offsets belongs to one demand and one supply, so matching needs a sort instead of a pairwise join.
    """

    def build_intervals(
        queue: DataFrame, order: Sequence[Column], side: str
    ) -> DataFrame:
        details = struct(
            *[name for name in queue.columns if name not in (*keys, quantity)]
        ).alias("details")
        entry = struct(details, (col("_start") + col(quantity)).alias("end"))
        with_offsets = with_running_aggregates(
            queue, keys, order, split, _start=sum_before(col(quantity))
        )
        return with_offsets.select(*keys, "_start", entry.alias(side))

    intervals = with_running_aggregates(
        union_all(
            [
                build_intervals(demands, demand_order, "_demand"),
                build_intervals(supplies, supply_order, "_supply"),
            ]
        ),
        keys,
        [asc("_start")],
        split,
        _open_demand=last_before(col("_demand")),
        _open_supply=last_before(col("_supply")),
    )
    demand = coalesce("_demand", "_open_demand")
    supply = coalesce("_supply", "_open_supply")
    # When both sides start at the same offset, the first row pairs with an interval ending there and is filtered out.
    matched_qty = least(demand["end"], supply["end"]) - col("_start")
    return (
        intervals.filter(demand.isNotNull() & supply.isNotNull() & (matched_qty > 0))
        .select(
            *keys,
            demand["details"].alias("_taker"),
            supply["details"].alias("_giver"),
            matched_qty.alias(quantity),
        )
        .select(*keys, "_taker.*", "_giver.*", quantity)
    )
