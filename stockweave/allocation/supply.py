"""Warehouse supply: usable stock, expiry buckets and buying status."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lower, when

from stockweave.allocation.inputs import (
    POOL_KEYS,
    PRODUCT_COLUMN,
    WAREHOUSE_PRODUCT_KEYS,
)
from stockweave.functions.numeric import sum_or_zero
from stockweave.models.dimensions import with_product

# Stock conditions that may be sent to stores.
USABLE_CONDITIONS = ("good", "deep")

# The expiry buckets: lots that must be picked within the horizon, and all others.
EXPIRY_HORIZON = timedelta(days=30)
EXPIRING, LASTING = "in_30", "post_30"


def get_usable_lots(stock_lots: DataFrame, run_date: date) -> DataFrame:
    """Return sellable warehouse lots. Overdue lots are bucketed as ``EXPIRING``, undated lots as ``LASTING``."""
    is_in_warehouse = lower("store_type") == "warehouse"
    is_sellable = lower("inv_bucket").isin(*USABLE_CONDITIONS)
    is_expiring = col("picking_date") <= run_date + EXPIRY_HORIZON
    return stock_lots.filter(
        is_in_warehouse & is_sellable & col("available_qty").isNotNull()
    ).select(
        col("store_id").alias("mh_id"),
        col("sku").alias(PRODUCT_COLUMN),
        when(is_expiring, EXPIRING).otherwise(LASTING).alias("expiry_bucket"),
        "picking_date",
        "available_qty",
    )


def compute_net_lots(stock_lots: DataFrame, run_date: date) -> DataFrame:
    """Sum stock per pool and picking date, net of that date's adjustments, keeping only positive totals."""
    return (
        get_usable_lots(stock_lots, run_date)
        .groupBy(*POOL_KEYS, "picking_date")
        .agg(F.sum("available_qty").alias("available_qty"))
        .filter(col("available_qty") > 0)
    )


def picking_order() -> list[Column]:
    """Return the sort order for picking a pool's lots: earliest picking date first, nulls last."""
    return [asc_nulls_last("picking_date")]


def build_stock_pools(stock_lots: DataFrame, run_date: date) -> DataFrame:
    """Sum usable stock per pool, net of negative adjustments, keeping only positive totals."""
    return (
        get_usable_lots(stock_lots, run_date)
        .groupBy(*POOL_KEYS)
        .agg(F.sum("available_qty").alias("mh_inventory_qty"))
        .filter(col("mh_inventory_qty") > 0)
    )


def get_buying_warehouses(purchase_orders: DataFrame) -> DataFrame:
    """Return warehouse-product combinations with a closed order for a live store; all others count as dead stock."""
    is_closed_for_live_store = (lower("validation_status") == "closed") & (
        lower("store_phase") == "live"
    )
    return (
        purchase_orders.filter(is_closed_for_live_store)
        .dropna(subset="mh_id")
        .select(*WAREHOUSE_PRODUCT_KEYS)
        .distinct()
    )


def compute_stock_ageing(
    stock_lots: DataFrame, dim_sku: DataFrame, run_date: date
) -> DataFrame:
    """Compute usable stock and its value per warehouse and age band, with separate bands for expired and undated lots."""
    picking_date = col("picking_date")
    units = col("units")
    age_band = (
        when(picking_date.isNull(), "undated")
        .when(picking_date < run_date, "expired")
        .otherwise(col("expiry_bucket"))
    )
    product_totals = (
        get_usable_lots(stock_lots, run_date)
        .groupBy(
            "mh_id", age_band.alias("age_band"), col(PRODUCT_COLUMN).alias("sku_id")
        )
        .agg(F.sum("available_qty").alias("units"))
    )
    return (
        with_product(product_totals, dim_sku, "mrp")
        .groupBy("mh_id", "age_band")
        .agg(
            count("sku_id").alias("n_products"),
            F.sum(units).alias("units"),
            sum_or_zero(units * col("mrp")).alias("stock_value"),
            sum_or_zero(when(col("mrp").isNull(), units)).alias("unpriced_units"),
        )
    )
