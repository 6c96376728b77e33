"""Approximate aggregations using fixed-size sketches, for when exact ones shuffle too much data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from stockweave.functions.money import line_revenue
from stockweave.models.dimensions import with_product
from stockweave.sales.trends import sales_date

# 2**14 HyperLogLog registers: a standard error of 0.8 percent in at most 16 KiB.
DISTINCT_SKETCH_BITS = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the store's order count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Enough counters to keep each product's count error below 0.05 percent of the day's lines.
FREQUENT_ITEM_COUNTERS = 6000


def order_sketches(lines: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of order ids per day and category."""
    return (
        with_product(
            lines.dropna(subset=["order_id", "order_date_ist"]), dim_sku, "category"
        )
        .groupBy(sales_date(), "category")
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("order_id", DISTINCT_SKETCH_BITS).alias("orders"),
        )
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders by day and category, by day, by category and overall.

    To restrict the period, filter the sketches by ``sales_date`` first.
    """
    by_day = grouping("sales_date") == 0
    by_category = grouping("category") == 0
    level = (
        when(by_day & by_category, "day_category")
        .when(by_day, "day")
        .when(by_category, "category")
    )
    return (
        sketches.cube("sales_date", "category")
        .agg(
            level.otherwise("total").alias("rollup_level"),
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
        .select("rollup_level", "sales_date", "category", "n_lines", "approx_orders")
    )


def estimate_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value per store."""
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lines.dropna(subset=["order_id", "quantity", "unit_price"])
        .groupBy("store_id", "order_id")
        .agg(F.sum(line_revenue()).cast("double").alias("value"))
        .groupBy("store_id")
        .agg(
            count("*").alias("n_orders"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def estimate_daily_best_sellers(
    lines: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Estimate which products appear on at least ``min_share`` of a day's lines, excluding returns."""
    max_frequent_items = math.ceil(1 / min_share)
    n_counters = max(FREQUENT_ITEM_COUNTERS, 20 * max_frequent_items)
    top_skus = call_function(
        "approx_top_k", col("sku_id"), lit(2 * max_frequent_items), lit(n_counters)
    )
    return (
        lines.filter(col("quantity") > 0)
        .dropna(subset=["sku_id", "order_date_ist"])
        .groupBy(sales_date())
        .agg(count("*").alias("day_lines"), top_skus.alias("leaders"))
        .select(
            "sales_date", "day_lines", inline("leaders").alias("sku_id", "approx_lines")
        )
        .filter(col("approx_lines") >= col("day_lines") * min_share)
        .select("sales_date", "sku_id", "day_lines", "approx_lines")
    )
