"""Entry points that build sales reports from a directory of staging tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockweave.defaults import PERIOD_START
from stockweave.functions.money import money_as_double
from stockweave.models.price_history import build_mrp_history
from stockweave.models.star import StagedStar
from stockweave.sales import estimates, pricing, products, revenue, trends
from stockweave.sources.tables import Namespace


def revenue_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by city and category for orders retained in the orders table, highest first."""
    star = StagedStar(spark, data_dir)
    report = revenue.order_revenue_by_city_category(
        star.model("orders"), star.lines, star.dim_store, star.dim_sku
    )
    return money_as_double(report)


def revenue_by_city_category_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by city and category across all order lines, highest first."""
    star = StagedStar(spark, data_dir)
    return money_as_double(
        revenue.line_revenue_by_city_category(star.lines, star.dim_store, star.dim_sku)
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to the store, city, region and chain levels."""
    star = StagedStar(spark, data_dir)
    return money_as_double(revenue.hierarchy_totals(star.lines, star.dim_store))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per local date, flagging revenue drops of more than 20 percent."""
    return money_as_double(trends.daily_trend(StagedStar(spark, data_dir).lines))


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales trend for each store."""
    return money_as_double(
        trends.daily_trend_per_store(StagedStar(spark, data_dir).lines)
    )


def revenue_drop_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each flagged revenue drop by city and category."""
    star = StagedStar(spark, data_dir)
    return money_as_double(
        trends.drop_contributions(star.lines, star.dim_store, star.dim_sku)
    )


def week_over_week_sales(
    spark: SparkSession, data_dir: str, first_day: date = PERIOD_START
) -> DataFrame:
    """Compare sales in two consecutive weeks per store and category."""
    star = StagedStar(spark, data_dir)
    return money_as_double(trends.week_over_week(star.lines, star.dim_sku, first_day))


def weekly_revenue_bridge(
    spark: SparkSession, data_dir: str, first_day: date = PERIOD_START
) -> DataFrame:
    """Decompose each category's week-over-week revenue change into volume, price and range effects."""
    star = StagedStar(spark, data_dir)
    return money_as_double(
        trends.weekly_revenue_bridge(star.lines, star.dim_sku, first_day)
    )


def hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average and peak order counts per store and hour of day, for shift planning."""
    return trends.hourly_workload(StagedStar(spark, data_dir).lines)


def top_skus_per_store(spark: SparkSession, data_dir: str, ranks: int = 3) -> DataFrame:
    """Return each store's best-selling products, including ties."""
    return products.best_sellers_per_store(StagedStar(spark, data_dir).lines, ranks)


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C."""
    return money_as_double(products.abc_classes(StagedStar(spark, data_dir).lines))


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that are frequently bought together."""
    return products.frequent_product_pairs(
        StagedStar(spark, data_dir).lines, min_baskets
    )


def promo_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per promotion code, including sales without a code."""
    return money_as_double(pricing.promotion_totals(StagedStar(spark, data_dir).lines))


def discount_against_mrp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's discount against MRP and its count of lines priced above that legal maximum."""
    star = StagedStar(spark, data_dir)
    mrp_history = build_mrp_history(
        star.dim_sku, star.tables.read("sku_master_updates")
    )
    return money_as_double(pricing.mrp_discounts(star.lines, mrp_history))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of daily demand per category."""
    star = StagedStar(spark, data_dir)
    return pricing.category_elasticity(star.lines, star.dim_sku)


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the daily order sketches under ``target`` and estimate distinct orders at every rollup level."""
    star = StagedStar(spark, data_dir)
    sketches = estimates.order_sketches(star.lines, star.dim_sku)
    return estimates.estimate_distinct_orders(
        Namespace.create(spark, target).replace("order_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per store."""
    return estimates.estimate_order_value_quantiles(StagedStar(spark, data_dir).lines)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequently ordered products across all stores."""
    return estimates.estimate_daily_best_sellers(StagedStar(spark, data_dir).lines)
