"""Entry points that build inventory reports from a directory of staging tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockweave.defaults import REPORT_DATE
from stockweave.functions.money import money_as_double
from stockweave.inventory import availability, cover, rebalancing, signals
from stockweave.models.star import StagedStar
from stockweave.sources.tables import Namespace


def days_of_cover(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return days of cover per store and SKU at the previous week's sales rate."""
    star = StagedStar(spark, data_dir)
    return cover.compute_days_of_cover(star.lines, star.stock_counts, report_date)


def rolling_days_of_cover(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute days of cover for every snapshot date and write the result by date under ``target``."""
    star = StagedStar(spark, data_dir)
    daily_cover = cover.compute_daily_cover(star.lines, star.stock_counts)
    return Namespace.create(spark, target).replace("rolling_days_of_cover", daily_cover)


def idle_stock(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the quantity and value of store stock with no sales in the past week."""
    star = StagedStar(spark, data_dir)
    return money_as_double(
        cover.find_idle_stock(star.lines, star.stock_counts, star.dim_sku, report_date)
    )


def daily_stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-stock rate and stock value per day, city and category."""
    star = StagedStar(spark, data_dir)
    return money_as_double(
        availability.compute_in_stock_rates(
            star.stock_counts, star.dim_store, star.dim_sku
        )
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive days with no closing stock, per store and SKU."""
    return availability.find_stockout_runs(StagedStar(spark, data_dir).stock_counts)


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit sales each store lost to stockouts."""
    star = StagedStar(spark, data_dir)
    return availability.estimate_lost_sales(star.lines, star.stock_counts)


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer deliveries and shrinkage per store and day."""
    star = StagedStar(spark, data_dir)
    return availability.infer_stock_movements(star.lines, star.stock_counts)


def reorder_points(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    lead_days: int = 2,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute safety stock and reorder points from each store-SKU pair's daily sales variability."""
    star = StagedStar(spark, data_dir)
    return signals.compute_reorder_points(
        star.lines, star.stock_counts, report_date, lead_days, service_level
    )


def phantom_stock(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    max_chance: float = 0.01,
) -> DataFrame:
    """Return recount candidates: store-SKU pairs that are recorded as in stock but have stopped selling."""
    star = StagedStar(spark, data_dir)
    return signals.detect_phantom_stock(
        star.lines, star.stock_counts, report_date, max_chance
    )


def store_to_store_transfers(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    need_days: int = 3,
    keep_days: int = 14,
) -> DataFrame:
    """Plan transfers from overstocked stores to low-stock stores in the same city."""
    star = StagedStar(spark, data_dir)
    return rebalancing.plan_intra_city_transfers(
        star.lines, star.stock_counts, star.dim_store, report_date, need_days, keep_days
    )
