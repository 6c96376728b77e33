"""Post-allocation reports: purchase requirements for unmet demand and unallocated expiring stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from stockweave.allocation.inputs import (
    PAIR_PARTITION_KEYS,
    POOL_PARTITION_KEYS,
    POOL_KEYS,
    PRODUCT_COLUMN,
    WAREHOUSE_PRODUCT_KEYS,
)
from stockweave.allocation.network import BUYING
from stockweave.allocation.supply import (
    EXPIRING,
    compute_net_lots,
    picking_order,
    build_stock_pools,
)
from stockweave.functions.numeric import (
    clamp_non_negative,
    zero_if_null,
    sum_or_zero,
    exclusive_running_sum,
)
from stockweave.models.dimensions import with_product


def compute_purchase_requirements(allocation: DataFrame) -> DataFrame:
    """Compute the quantity each warehouse should purchase to cover eligible stores' unmet demand.

    A store's shortfall is assigned to its top-ranked warehouse, preferring those that still buy
    the product. That warehouse's leftover stock is deducted from the purchase quantity.
    """
    preference_window = Window.partitionBy(*PAIR_PARTITION_KEYS).orderBy(
        col("mh_type") != BUYING, "mh_pref_rank", "mh_id"
    )
    has_shortfall = (col("eligible") == 1) & (col("store_unmet") > 0)
    return (
        allocation.dropna(subset="mh_id")
        .withColumn(
            "shortfall",
            when(
                has_shortfall & (row_number().over(preference_window) == 1),
                col("store_unmet"),
            ),
        )
        .groupBy(*POOL_KEYS, "mh_type", "mh_inventory_qty")
        .agg(
            count("shortfall").alias("n_stores"),
            F.sum("shortfall").alias("unmet_units"),
            F.sum("final_alloc").alias("drawn"),
        )
        .groupBy(*WAREHOUSE_PRODUCT_KEYS, "mh_type")
        .agg(
            F.sum("n_stores").alias("n_stores"),
            F.sum("unmet_units").alias("unmet_units"),
            sum_or_zero(col("mh_inventory_qty") - col("drawn")).alias("leftover_units"),
        )
        .filter(col("n_stores") > 0)
        .withColumn(
            "purchase_qty",
            clamp_non_negative(col("unmet_units") - col("leftover_units")),
        )
    )


def find_unallocated_expiring_lots(
    allocation: DataFrame, stock_lots: DataFrame, dim_sku: DataFrame, run_date: date
) -> DataFrame:
    """Return the unallocated units of each expiring lot, valued at MRP.

    Allocations consume a pool's earliest lots first. Negative adjustments that exceed the stock of their
    own picking date are deducted from the latest lots, so the units sum to the pool's remaining stock.
    """
    is_expiring = col("expiry_bucket") == EXPIRING
    allocated_by_pool = allocation.groupBy(*POOL_KEYS).agg(
        F.sum("final_alloc").alias("drawn")
    )
    pools = (
        build_stock_pools(stock_lots, run_date)
        .filter(is_expiring)
        .join(allocated_by_pool, POOL_KEYS, "left")
    )
    # A pool has one lot per picking date, so the window partition size is bounded by the number of dates.
    lot_start = exclusive_running_sum(
        col("available_qty"),
        Window.partitionBy(*POOL_PARTITION_KEYS).orderBy(*picking_order()),
    )
    unallocated_units = least(
        lot_start + col("available_qty"), col("mh_inventory_qty")
    ) - greatest(lot_start, zero_if_null("drawn"))
    lots = (
        compute_net_lots(stock_lots, run_date)
        .join(pools, POOL_KEYS)
        .withColumns({"units": unallocated_units, "sku_id": col(PRODUCT_COLUMN)})
        .filter(col("units") > 0)
    )
    return with_product(lots, dim_sku, "mrp").select(
        *WAREHOUSE_PRODUCT_KEYS,
        "picking_date",
        datediff("picking_date", lit(run_date)).alias("days_left"),
        "units",
        (col("units") * col("mrp")).alias("stock_value"),
    )
