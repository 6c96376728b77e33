"""Reorder points and phantom stock detection, based on demand observed on in-stock days.

Both use the full history up to and including the report date.
Zero-sales days with no stock or no stock count are ignored because they say little about demand.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp, when

from stockweave.functions.numeric import flag
from stockweave.inventory.availability import is_in_stock
from stockweave.inventory.ledger import (
    PAIR_KEYS,
    filter_complete_counts,
    build_daily_ledger,
)
from stockweave.models.facts import lines_in_period


def compute_reorder_points(
    lines: DataFrame,
    stock_counts: DataFrame,
    report_date: date,
    lead_days: int,
    service_level: float,
) -> DataFrame:
    """Compute the reorder point per store-SKU pair that covers ``lead_days`` with probability ``service_level``.

    Assumes independent, normally distributed daily demand. Pairs with fewer than two in-stock days have no
    sample standard deviation and are excluded. ``reorder_now`` is 0 if there is no count on ``report_date``.
    """
    demand = when(is_in_stock(), col("sold_units"))
    safety_stock = col("stddev_units") * (
        NormalDist().inv_cdf(service_level) * math.sqrt(lead_days)
    )
    return (
        _build_ledger_as_of(lines, stock_counts, report_date)
        .groupBy(*PAIR_KEYS)
        .agg(
            _closing_qty_on(report_date),
            count(demand).alias("in_days"),
            avg(demand).alias("mean_units"),
            stddev_samp(demand).alias("stddev_units"),
        )
        .filter(col("in_days") >= 2)
        .withColumns(
            {
                "safety_stock": safety_stock,
                "reorder_point": col("mean_units") * lead_days + safety_stock,
            }
        )
        .withColumn("reorder_now", flag(col("closing_qty") < col("reorder_point")))
    )


def detect_phantom_stock(
    lines: DataFrame, stock_counts: DataFrame, report_date: date, max_chance: float
) -> DataFrame:
    """Return store-SKU pairs that are in stock on ``report_date`` but have an improbably long run without sales.

    ``chance`` is the probability of that many in-stock days without a sale, given the pair's earlier
    sales frequency. Phantom stock is usually lost, spoiled or misplaced, and it blocks reordering.
    """
    snapshot_date = col("snapshot_date")
    has_sales = col("sold_units") > 0
    is_after_last_sale = snapshot_date > col("last_sale_date")
    # Laplace smoothing prevents a short history from giving a no-sale probability of zero.
    no_sale_probability = (count_if(~is_after_last_sale & ~has_sales) + 1) / (
        count_if(~is_after_last_sale) + 2
    )
    return (
        _build_ledger_as_of(lines, stock_counts, report_date)
        .filter(is_in_stock() | has_sales)
        .withColumn(
            "last_sale_date",
            F.max(when(has_sales, snapshot_date)).over(
                Window.partitionBy("sku_id", "store_id")
            ),
        )
        .groupBy(*PAIR_KEYS, "last_sale_date")
        .agg(
            _closing_qty_on(report_date),
            count_if(is_after_last_sale).alias("silent_days"),
            F.pow(no_sale_probability, count_if(is_after_last_sale)).alias("chance"),
        )
        .filter(is_in_stock() & (col("chance") < max_chance))
    )


def _build_ledger_as_of(
    lines: DataFrame, stock_counts: DataFrame, report_date: date
) -> DataFrame:
    counts = filter_complete_counts(stock_counts).filter(
        col("snapshot_date") <= report_date
    )
    return build_daily_ledger(
        lines_in_period(lines, before=report_date + timedelta(days=1)), counts
    )


def _closing_qty_on(snapshot_date: date) -> Column:
    return F.max(when(col("snapshot_date") == snapshot_date, col("closing_qty"))).alias(
        "closing_qty"
    )
