"""Allocation metrics by warehouse, store and pool."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, count_if, when

from stockweave.allocation.inputs import (
    POOL_PARTITION_KEYS,
    PAIR_KEYS,
    POOL_KEYS,
    PRODUCT_COLUMN,
)
from stockweave.functions.numeric import zero_if_null, safe_divide, sum_or_zero
from stockweave.models.dimensions import with_store
from stockweave.operators.joins import lookup
from stockweave.operators.running import key_total, with_running_aggregates


def summarize_by_reason(allocation: DataFrame) -> DataFrame:
    """Count edges, stores and products and sum units per warehouse, priority tier and reason."""
    return allocation.groupBy("mh_id", "priority_tier", "reason").agg(
        count("*").alias("n_rows"),
        count_distinct("store_id").alias("n_stores"),
        count_distinct(PRODUCT_COLUMN).alias("n_products"),
        F.sum("desired_alloc").alias("desired_units"),
        F.sum("final_alloc").alias("allocated_units"),
    )


def compute_fill_rates(allocation: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Compute each store's fill rate: allocated units as a share of its eligible requirement."""
    required = col("requirement")
    allocated = col("allocated")
    fill_rates = (
        allocation.filter((col("eligible") == 1) & (required > 0))
        .groupBy(*PAIR_KEYS, "requirement")
        .agg(F.sum("final_alloc").alias("allocated"))
        .groupBy("store_id")
        .agg(
            count("*").alias("n_products"),
            count_if(allocated == required).alias("n_filled"),
            count_if(allocated == 0).alias("n_unserved"),
            F.sum(required).alias("required_units"),
            F.sum(allocated).alias("allocated_units"),
            safe_divide(F.sum(allocated), F.sum(required)).alias("fill_rate"),
        )
    )
    return with_store(fill_rates, dim_store, "city").select(
        "store_id", "city", *fill_rates.columns[1:]
    )


def compute_pool_usage(allocation: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute allocated and leftover units per pool, including pools not linked to any store."""
    measures = {
        "n_stores": count("*"),
        "desired_units": F.sum("desired_alloc"),
        "allocated_units": F.sum("final_alloc"),
    }
    pool_totals = allocation.groupBy(*POOL_KEYS).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    status = (
        when(col("n_stores") == 0, "unreachable")
        .when(col("allocated_units") == 0, "unused")
        .when(col("leftover_units") > 0, "partly_used")
        .otherwise("used_up")
    )
    return (
        pools.join(pool_totals, POOL_KEYS, "left")
        .withColumns({name: zero_if_null(name) for name in measures})
        .withColumn("leftover_units", col("mh_inventory_qty") - col("allocated_units"))
        .withColumn("pool_status", status)
    )


def classify_shortages(
    allocation: DataFrame, pools: DataFrame, split: bool = False
) -> DataFrame:
    """Assign one root cause to each pair with unmet demand, separating network shortages from stock imbalances."""
    store_order = [asc("store_id")]
    pairs = (
        with_running_aggregates(
            allocation,
            POOL_PARTITION_KEYS,
            store_order,
            split,
            drawn=key_total(col("final_alloc")),
        )
        .groupBy(*PAIR_KEYS, "eligible", "store_unmet")
        .agg(
            count("mh_id").alias("n_candidates"),
            F.sum("final_alloc").alias("allocated"),
            sum_or_zero(col("mh_inventory_qty") - col("drawn")).alias(
                "reachable_leftover"
            ),
        )
    )
    pairs = with_running_aggregates(
        pairs,
        [PRODUCT_COLUMN],
        store_order,
        split,
        network_allocated=key_total(col("allocated")),
    )
    network_stock = (
        pools.dropna(subset="mh_id")
        .groupBy(PRODUCT_COLUMN)
        .agg(F.sum("mh_inventory_qty").alias("network_stock"))
    )
    cause = (
        when(col("eligible") == 0, "open_po")
        .when(col("n_candidates") == 0, "no_candidate")
        .when(col("reachable_leftover") > 0, "not_respilled")
        .when(col("network_leftover") > 0, "stock_elsewhere")
        .otherwise("network_shortage")
    )
    return (
        lookup(pairs.filter(col("store_unmet") > 0), network_stock, [PRODUCT_COLUMN])
        .withColumn(
            "network_leftover", zero_if_null("network_stock") - col("network_allocated")
        )
        .select(
            *PAIR_KEYS,
            "store_unmet",
            "reachable_leftover",
            "network_leftover",
            cause.alias("cause"),
        )
    )
