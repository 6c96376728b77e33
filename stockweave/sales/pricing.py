"""Pricing reports: promotions, discounts against the maximum retail price (MRP) and price elasticity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    log,
    regr_sxx,
    regr_sxy,
    upper,
    when,
)

from stockweave.functions.money import line_revenue
from stockweave.functions.numeric import zero_if_null, safe_divide
from stockweave.functions.text import trimmed_or_null
from stockweave.models.dimensions import with_product
from stockweave.operators.as_of import as_of_join
from stockweave.operators.joins import null_safe_lookup
from stockweave.sales.trends import sales_date, sales_totals
from stockweave.sources.scratch import reliable_checkpoint

# Below this sum of squares, a category's prices are effectively constant and its elasticity is null.
MIN_PRICE_VARIATION = 1e-9


def promotion_totals(lines: DataFrame) -> DataFrame:
    """Return daily sales and revenue share per promotion code. Lines without a code are grouped under null."""
    promo_code = upper(trimmed_or_null("promo")).alias("promo_code")
    promo_totals = reliable_checkpoint(
        lines.groupBy(sales_date(), promo_code).agg(*sales_totals())
    )
    # There can be as many codes as orders, but daily revenue has one row per day and is safe to broadcast.
    daily_revenue = broadcast(
        promo_totals.groupBy("sales_date").agg(
            F.sum("total_revenue").alias("day_revenue")
        )
    )
    return null_safe_lookup(promo_totals, daily_revenue, ["sales_date"]).select(
        "sales_date",
        "promo_code",
        "total_orders",
        zero_if_null("total_units").alias("total_units"),
        zero_if_null("total_revenue").alias("total_revenue"),
        safe_divide(zero_if_null("total_revenue"), col("day_revenue")).alias(
            "revenue_share"
        ),
    )


def mrp_discounts(lines: DataFrame, mrp_history: DataFrame) -> DataFrame:
    """Compute each product's discount against the MRP in effect at the time of each sale.

    ``lines`` must include ``order_ts``. Sales before a product's first MRP are excluded.
    """
    sales = (
        lines.filter(col("quantity") > 0)
        .select("sku_id", "order_ts", "quantity", "unit_price")
        .dropna()
    )
    mrp_changes = mrp_history.withColumnRenamed("valid_from", "order_ts")
    revenue = F.sum(line_revenue())
    mrp_value = F.sum(col("quantity") * col("mrp"))
    return (
        as_of_join(sales, mrp_changes, key="sku_id", time="order_ts", value="mrp")
        .dropna(subset="mrp")
        .groupBy("sku_id")
        .agg(
            count("*").alias("n_lines"),
            revenue.alias("revenue"),
            mrp_value.alias("mrp_value"),
            (mrp_value - revenue).alias("discount"),
            count_if(col("unit_price") > col("mrp")).alias("lines_above_mrp"),
        )
    )


def category_elasticity(lines: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Estimate price elasticity per category by regressing log daily units on log daily price.

    Each product is centred on its own means (product fixed effects), so price differences between
    products do not affect the slope. The centred sums come from each product's variance and
    covariance, which avoids a second pass.
    """
    observations = (
        lines.filter((col("quantity") > 0) & (col("unit_price") > 0))
        .dropna(subset=["sku_id", "order_date_ist"])
        .groupBy("sku_id", "order_date_ist")
        .agg(
            log(safe_divide(F.sum(line_revenue()), F.sum("quantity"))).alias("x"),
            log(F.sum("quantity")).alias("y"),
        )
    )
    product_stats = observations.groupBy("sku_id").agg(
        count("*").alias("n_points"),
        regr_sxx("y", "x").alias("xx"),
        regr_sxy("y", "x").alias("xy"),
    )
    return (
        with_product(product_stats, dim_sku, "category")
        .groupBy("category")
        .agg(
            count("*").alias("n_products"),
            F.sum("n_points").alias("n_points"),
            when(F.sum("xx") >= MIN_PRICE_VARIATION, F.sum("xy") / F.sum("xx")).alias(
                "elasticity"
            ),
        )
    )
