"""Days of cover and replenishment requirements for store stock, based on the recent sales rate."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date

from stockweave.functions.numeric import (
    clamp_non_negative,
    zero_if_null,
    ceil_divide,
    safe_divide,
)
from stockweave.inventory.ledger import (
    PAIR_KEYS,
    filter_complete_counts,
    build_daily_ledger,
)
from stockweave.models.dimensions import with_product
from stockweave.models.facts import lines_in_period

# The sales rate is averaged over this many days before the report date, including days with no sales.
SALES_RATE_WINDOW_DAYS = 7

# Sentinel days of cover, used when the sales rate is zero or the stock quantity is null.
INFINITE_COVER_DAYS = 9999.0


def compute_days_of_cover(
    lines: DataFrame, stock_counts: DataFrame, report_date: date
) -> DataFrame:
    """Compute days of cover for each store-SKU pair with a stock count on ``report_date``."""
    return _with_cover(join_stock_and_recent_sales(lines, stock_counts, report_date))


def compute_daily_cover(lines: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Compute the result of :func:`compute_days_of_cover` for every snapshot date in a single pass."""
    trailing_window = (
        Window.partitionBy(*PAIR_KEYS)
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(-SALES_RATE_WINDOW_DAYS, -1)
    )
    recent_units = F.sum("net_units").over(trailing_window)
    ledger = build_daily_ledger(lines, stock_counts).withColumn(
        "recent_units", zero_if_null(recent_units)
    )
    return _with_cover(
        ledger.filter("counted").select(
            "snapshot_date", *PAIR_KEYS, "closing_qty", "recent_units"
        )
    )


def compute_cover_after_allocation(
    cover: DataFrame, allocation: DataFrame
) -> DataFrame:
    """Return days of cover before and after an allocation for each row from :func:`compute_days_of_cover`."""
    deliveries = allocation.groupBy(
        "store_id", col("product_variant_id").alias("sku_id")
    ).agg(F.sum("final_alloc").alias("allocated_units"))
    allocated_units = zero_if_null("allocated_units")
    return cover.join(deliveries, PAIR_KEYS, "left").select(
        *PAIR_KEYS,
        "closing_qty",
        "avg_daily_sales",
        allocated_units.alias("allocated_units"),
        col("days_of_cover").alias("cover_before"),
        _days_of_cover(col("closing_qty") + allocated_units).alias("cover_after"),
    )


def compute_replenishment_requirement(
    lines: DataFrame, stock_counts: DataFrame, report_date: date, target_days: int
) -> DataFrame:
    """Compute the whole units each store needs to reach ``target_days`` of cover, in the allocation input schema."""
    on_hand = clamp_non_negative("closing_qty")
    return join_stock_and_recent_sales(
        lines, filter_complete_counts(stock_counts), report_date
    ).select(
        "store_id",
        col("sku_id").alias("product_variant_id"),
        on_hand.alias("on_hand"),
        col("recent_units").alias("units_7d"),
        clamp_non_negative(required_stock(target_days) - on_hand).alias("requirement"),
    )


def find_idle_stock(
    lines: DataFrame, stock_counts: DataFrame, dim_sku: DataFrame, report_date: date
) -> DataFrame:
    """Return stock with no sales on ``report_date`` or in the preceding week, valued at MRP."""
    stock = _get_closing_stock(
        filter_complete_counts(stock_counts), report_date
    ).filter(col("closing_qty") > 0)
    last_sales = (
        lines_in_period(lines, before=report_date + timedelta(days=1))
        .filter(col("quantity") > 0)
        .groupBy(*PAIR_KEYS)
        .agg(F.max("order_date_ist").alias("last_sale_date"))
    )
    last_sale_date = col("last_sale_date")
    idle_stock = stock.join(last_sales, PAIR_KEYS, "left").filter(
        last_sale_date.isNull()
        | (last_sale_date < report_date - timedelta(days=SALES_RATE_WINDOW_DAYS))
    )
    return with_product(idle_stock, dim_sku, "mrp").select(
        *PAIR_KEYS,
        "closing_qty",
        "last_sale_date",
        (col("closing_qty") * col("mrp")).alias("stock_value"),
    )


def required_stock(cover_days: int) -> Column:
    """Return the units needed for ``cover_days`` at the sales rate implied by ``recent_units``, rounded up."""
    return clamp_non_negative(
        ceil_divide(col("recent_units") * cover_days, lit(SALES_RATE_WINDOW_DAYS))
    )


def join_stock_and_recent_sales(
    lines: DataFrame, stock_counts: DataFrame, snapshot_date: date
) -> DataFrame:
    """Left join each store-SKU pair's ``closing_qty`` on ``snapshot_date`` to the prior week's ``recent_units``.

    Both sides are already grouped by the join key, so the join needs no extra shuffle.
    """
    recent_lines = lines_in_period(
        lines,
        since=snapshot_date - timedelta(days=SALES_RATE_WINDOW_DAYS),
        before=snapshot_date,
    )
    sales = recent_lines.groupBy(*PAIR_KEYS).agg(
        F.sum("quantity").alias("recent_units")
    )
    return (
        _get_closing_stock(stock_counts, snapshot_date)
        .join(sales, PAIR_KEYS, "left")
        .withColumn("recent_units", zero_if_null("recent_units"))
    )


def _get_closing_stock(stock_counts: DataFrame, snapshot_date: date) -> DataFrame:
    counts = stock_counts.filter(col("snapshot_date") == snapshot_date)
    return counts.groupBy(*PAIR_KEYS).agg(F.min("closing_qty").alias("closing_qty"))


def _with_cover(stock: DataFrame) -> DataFrame:
    with_sales_rate = stock.withColumn(
        "avg_daily_sales", col("recent_units") / SALES_RATE_WINDOW_DAYS
    ).drop("recent_units")
    return with_sales_rate.withColumn(
        "days_of_cover", _days_of_cover(col("closing_qty"))
    )


def _days_of_cover(units: Column) -> Column:
    return coalesce(
        safe_divide(units, col("avg_daily_sales")), lit(INFINITE_COVER_DAYS)
    )
