"""Revenue aggregations by city, category and store hierarchy level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_first,
    get,
    grouping,
    lag,
    lit,
    struct,
)

from stockweave.functions.money import line_revenue
from stockweave.functions.numeric import flag
from stockweave.models.dimensions import with_product, with_store
from stockweave.operators.joins import prefilter
from stockweave.sources.scratch import reliable_checkpoint

# Store hierarchy levels from the top down, mapped to their grouping columns.
_LEVELS = {
    "total": [],
    "region": ["region"],
    "city": ["region", "city"],
    "store": ["region", "city", "store_id"],
}


def order_revenue_by_city_category(
    orders: DataFrame, lines: DataFrame, dim_store: DataFrame, dim_sku: DataFrame
) -> DataFrame:
    """Aggregate the revenue of ``orders`` by store city and order line category.

    Each line is counted once per matching row in ``orders``. Both sides are aggregated before
    the join, so even a very large order produces at most one row per city and category.
    """
    order_counts = reliable_checkpoint(
        with_store(orders, dim_store, "city").groupBy("order_id", "city").count()
    )
    order_values = (
        with_product(
            prefilter(lines, order_counts.select("order_id")), dim_sku, "category"
        )
        .groupBy("order_id", "category")
        .agg(F.sum(line_revenue()).alias("value"))
    )
    return (
        order_counts.join(order_values, "order_id", "left")
        .groupBy("city", "category")
        .agg(F.sum(col("value") * col("count")).alias("revenue"))
        .orderBy(desc_nulls_first("revenue"))
    )


def line_revenue_by_city_category(
    lines: DataFrame, dim_store: DataFrame, dim_sku: DataFrame
) -> DataFrame:
    """Aggregate revenue by city and category, counting each line once so that the total matches the input."""
    store_sku_totals = lines.groupBy("store_id", "sku_id").agg(
        count("*").alias("n_lines"), F.sum(line_revenue()).alias("revenue")
    )
    return (
        with_product(
            with_store(store_sku_totals, dim_store, "city"), dim_sku, "category"
        )
        .groupBy("city", "category")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue"))
        .orderBy(desc_nulls_first("revenue"))
    )


def hierarchy_totals(lines: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Roll up orders, units and revenue to the store, city, region and chain levels.

    At each level, an order that spans stores is attributed to its first store in each group.
    This makes distinct order counts additive, so the rollup only needs one row per store.
    """
    order_window = Window.partitionBy("order_id").orderBy(*_LEVELS["store"])
    first_store_flags = []
    for level, group_cols in _LEVELS.items():
        group_key = struct("order_id", *group_cols)
        is_first = col("order_id").isNotNull() & ~group_key.eqNullSafe(
            lag(group_key).over(order_window)
        )
        first_store_flags.append(flag(is_first).alias(f"{level}_count"))
    measures = ["units", "revenue", *[f"{level}_count" for level in _LEVELS]]

    order_totals = lines.groupBy("store_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue")
    )
    store_totals = (
        with_store(order_totals, dim_store, "region", "city")
        .select("*", *first_store_flags)
        .groupBy(*_LEVELS["store"])
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    depth = sum(1 - grouping(name) for name in _LEVELS["store"])
    return (
        store_totals.rollup(*_LEVELS["store"])
        .agg(
            get(lit(list(_LEVELS)), depth).alias("rollup_level"),
            get(array(*[F.sum(f"{level}_count") for level in _LEVELS]), depth).alias(
                "total_orders"
            ),
            F.sum("units").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
        )
        .select(
            "rollup_level",
            *_LEVELS["store"],
            "total_orders",
            "total_units",
            "total_revenue",
        )
    )
