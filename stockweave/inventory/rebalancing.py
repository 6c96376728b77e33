"""Stock transfers between nearby stores, which are faster than warehouse replenishment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, lower

from stockweave.functions.numeric import clamp_non_negative
from stockweave.functions.text import trimmed_or_null
from stockweave.inventory.cover import join_stock_and_recent_sales, required_stock
from stockweave.inventory.ledger import filter_complete_counts
from stockweave.models.dimensions import with_store
from stockweave.operators.hot_keys import has_hot_key
from stockweave.operators.queues import match_fifo
from stockweave.sources.scratch import reliable_checkpoint

_CITY_SKU_KEYS = ["city", "sku_id"]


def plan_intra_city_transfers(
    lines: DataFrame,
    stock_counts: DataFrame,
    dim_store: DataFrame,
    report_date: date,
    need_days: int,
    keep_days: int,
) -> DataFrame:
    """Plan transfers from stores with more than ``keep_days`` of cover to those with less than ``need_days``.

    Within each city, the largest shortfall is filled first from the largest surplus. City names are
    trimmed and lowercased before matching, and stores with no city are excluded.
    """
    if keep_days < need_days:
        raise ValueError(
            "a store must keep at least the days of cover that it would ask for"
        )
    on_hand = clamp_non_negative("closing_qty")
    stores = dim_store.withColumn("city", lower(trimmed_or_null("city"))).dropna(
        subset="city"
    )
    stock = join_stock_and_recent_sales(
        lines, filter_complete_counts(stock_counts), report_date
    )
    stock_positions = reliable_checkpoint(
        with_store(stock, stores, "city")
        .dropna(subset="city")
        .withColumns(
            {
                "need": required_stock(need_days) - on_hand,
                "surplus": on_hand - required_stock(keep_days),
            }
        )
    )

    def build_queue(store_alias: str, quantity_col: str) -> DataFrame:
        aliased_cols = [
            col("store_id").alias(store_alias),
            col(quantity_col).alias("units"),
        ]
        return stock_positions.filter(col(quantity_col) > 0).select(
            *_CITY_SKU_KEYS, quantity_col, *aliased_cols
        )

    return match_fifo(
        build_queue("to_store_id", "need"),
        build_queue("from_store_id", "surplus"),
        _CITY_SKU_KEYS,
        demand_order=[desc("need"), asc("to_store_id")],
        supply_order=[desc("surplus"), asc("from_store_id")],
        quantity="units",
        split=has_hot_key(stores, ["city"]),
    ).select(*_CITY_SKU_KEYS, "from_store_id", "to_store_id", "units")
