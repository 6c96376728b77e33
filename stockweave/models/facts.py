"""Fact tables: order lines, orders and closing stock."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, desc_nulls_last, lit

from stockweave.functions.local_time import local_date, local_time, start_of_local_day
from stockweave.functions.money import line_revenue
from stockweave.functions.text import surrogate_key
from stockweave.models.dimensions import updated_timestamp_column
from stockweave.operators.rows import first_per_key

LINE_COLUMNS = (
    "id",
    "order_id",
    "store_id",
    "sku_id",
    "quantity",
    "unit_price",
    "promo",
    "order_date_ist",
)
STOCK_KEY = ("snapshot_date", "store_id", "sku_id")

# Alternative deduplication keys for order lines.
STORE_PRODUCT_KEY = ("store_id", "sku_id")
ORDER_PRODUCT_KEY = ("order_id", "sku_id")


def with_line_columns(staged_orders: DataFrame) -> DataFrame:
    """Add the surrogate key and local order date to staged lines, and rename ``price`` to ``unit_price``."""
    return staged_orders.withColumnRenamed("price", "unit_price").withColumns(
        {
            "id": surrogate_key("order_id", "sku_id"),
            "order_date_ist": local_date(col("order_ts")),
        }
    )


def build_line_facts(staged_orders: DataFrame) -> DataFrame:
    """Build order line facts with a surrogate key and local order date, retaining duplicates."""
    return with_line_columns(staged_orders).select(*LINE_COLUMNS)


def build_stored_line_facts(
    staged_orders: DataFrame, origin: str = "staging"
) -> DataFrame:
    """Build the persisted form of :func:`build_line_facts`, adding ``origin`` and ``order_ts`` (to rebuild orders)."""
    return with_line_columns(staged_orders).select(
        *LINE_COLUMNS, "order_ts", lit(origin).alias("origin")
    )


def lines_in_period(
    lines: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Filter lines to local dates from ``since`` (inclusive) to ``before`` (exclusive).

    The date filter enables partition pruning on the persisted table. Lines are also filtered by timestamp,
    because only that predicate is pushed down to the Parquet scan when reading directly from staging.
    """
    for column, to_bound in (("order_ts", start_of_local_day), ("order_date_ist", lit)):
        if since and column in lines.columns:
            lines = lines.filter(col(column) >= to_bound(since))
        if before and column in lines.columns:
            lines = lines.filter(col(column) < to_bound(before))
    return lines


def latest_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest line per ``keys``, treating a null timestamp as the most recent."""
    tie_breakers = [
        name
        for name in ("order_id", "store_id", "quantity", "unit_price")
        if name not in keys
    ]
    return first_per_key(
        lines, keys, [desc_nulls_first("order_ts"), *map(desc_nulls_last, tie_breakers)]
    )


def order_facts(
    staged_orders: DataFrame,
    run_time: datetime,
    repeats: Sequence[str] = STORE_PRODUCT_KEY,
) -> DataFrame:
    """Deduplicate lines on the ``repeats`` columns, then aggregate by order, timestamp and store.

    By default only the latest sale of each product in each store is kept, which drops most older orders.
    Pass ``ORDER_PRODUCT_KEY`` to keep every order. Accepts either staged or persisted lines.
    """
    ordered_at = col("order_ts")
    return (
        latest_lines(with_line_columns(staged_orders), repeats)
        .groupBy("order_id", "order_ts", "store_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.sum(line_revenue()).alias("total_revenue"),
            count("*").alias("sku_count"),
        )
        .select(
            "*",
            local_time(ordered_at).alias("order_ts_ist"),
            local_date(ordered_at).alias("order_date_ist"),
            updated_timestamp_column(run_time),
        )
    )


def deduplicate_stock_counts(stock_counts: DataFrame) -> DataFrame:
    """Deduplicate stock counts by date, store and product, keeping the lowest quantity."""
    return stock_counts.groupBy(*STOCK_KEY).agg(
        F.min("closing_qty").alias("closing_qty")
    )


def stock_facts(stock_counts: DataFrame, run_time: datetime) -> DataFrame:
    """Build closing stock facts. Range partitioning by key lets one shuffle both deduplicate and cluster by date."""
    return deduplicate_stock_counts(stock_counts.repartitionByRange(*STOCK_KEY)).select(
        surrogate_key(*STOCK_KEY).alias("id"),
        "store_id",
        "sku_id",
        "snapshot_date",
        "closing_qty",
        updated_timestamp_column(run_time),
    )
