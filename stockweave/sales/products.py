"""Product reports: best sellers, ABC classification and market basket analysis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    dense_rank,
    desc_nulls_first,
    lit,
    when,
)

from stockweave.functions.money import line_revenue
from stockweave.functions.numeric import safe_divide
from stockweave.operators.frequent_pairs import frequent_pairs
from stockweave.operators.running import key_total, sum_before, with_running_aggregates

# A product qualifies for a class if higher-ranked products account for less than this share of revenue.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def best_sellers_per_store(lines: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each store's top products by units. Ties share a rank, so a store may exceed ``max_rank`` rows."""
    # Spark applies the rank limit within each partition before shuffling by store.
    rank_window = Window.partitionBy("store_id").orderBy(
        desc_nulls_first("total_units")
    )
    return (
        lines.groupBy("store_id", "sku_id")
        .agg(F.sum("quantity").alias("total_units"))
        .withColumn("sales_rank", dense_rank().over(rank_window))
        .filter(col("sales_rank") <= max_rank)
        .orderBy(asc_nulls_last("store_id"), "sales_rank")
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = col("revenue")
    product_revenue = (
        lines.dropna(subset="sku_id")
        .groupBy("sku_id")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    ranked = with_running_aggregates(
        product_revenue.filter(revenue > 0),
        keys=[],
        order=[revenue.desc(), asc("sku_id")],
        split=True,
        n_ahead=sum_before(lit(1)),
        ahead=sum_before(revenue),
        total=key_total(revenue),
    )
    preceding_revenue = col("ahead")
    total_revenue = col("total")
    return ranked.select(
        "sku_id",
        "revenue",
        (col("n_ahead") + 1).alias("revenue_rank"),
        safe_divide(preceding_revenue + revenue, total_revenue).alias(
            "cumulative_share"
        ),
        when(preceding_revenue < total_revenue * CLASS_A_SHARE, "A")
        .when(preceding_revenue < total_revenue * CLASS_B_SHARE, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def frequent_product_pairs(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders.

    A lift above 1 means the pair occurs more often than expected by chance.
    """
    purchases = lines.filter(col("quantity") > 0).select(
        col("order_id").alias("basket"), col("sku_id").alias("item")
    )
    return frequent_pairs(purchases, min_baskets).withColumnsRenamed(
        {"item_a": "sku_a", "item_b": "sku_b"}
    )
