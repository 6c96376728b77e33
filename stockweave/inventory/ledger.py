"""Daily ledger of stock counts and sales per store and SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stockweave.functions.numeric import sum_or_zero
from stockweave.models.facts import STOCK_KEY, deduplicate_stock_counts
from stockweave.operators.rows import union_all

PAIR_KEYS = ["store_id", "sku_id"]


def filter_complete_counts(stock_counts: DataFrame) -> DataFrame:
    """Drop stock counts with a null date, store, SKU or closing quantity."""
    return stock_counts.dropna(subset=[*STOCK_KEY, "closing_qty"])


def known_stock(stock_counts: DataFrame) -> DataFrame:
    """Return complete stock counts, deduplicated to one row per date, store and SKU."""
    return deduplicate_stock_counts(filter_complete_counts(stock_counts))


def build_ledger_entries(lines: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Union stock counts and sales with non-null dates, keyed by ``snapshot_date``, store and SKU.

    Aggregating the union replaces two aggregations and a full outer join with a single shuffle.
    """
    sales = lines.select(
        col("order_date_ist").alias("snapshot_date"), *PAIR_KEYS, "quantity"
    ).dropna()
    counts = stock_counts.dropna(subset="snapshot_date").select(
        *STOCK_KEY, "closing_qty", lit(True).alias("counted")
    )
    return union_all([counts, sales])


def build_daily_ledger(lines: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Build one row per ``snapshot_date``, store and SKU with a stock count or a sale.

    ``counted`` flags whether a count exists, and ``closing_qty`` is the minimum counted quantity.
    ``net_units`` includes returns; ``sold_units`` excludes them.
    """
    return (
        build_ledger_entries(lines, stock_counts)
        .groupBy(*STOCK_KEY)
        .agg(
            (count("counted") > 0).alias("counted"),
            F.min("closing_qty").alias("closing_qty"),
            sum_or_zero("quantity").alias("net_units"),
            sum_or_zero(when(col("quantity") > 0, col("quantity"))).alias("sold_units"),
        )
    )


def pair_history_window() -> WindowSpec:
    """Return a date-ordered window per store-SKU pair. At daily grain, the date range bounds partition size."""
    return Window.partitionBy("sku_id", "store_id").orderBy("snapshot_date")
