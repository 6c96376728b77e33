"""Completeness checks for null values, snapshot gaps, late-arriving lines and revenue lost to deduplication."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lead,
    lit,
    struct,
    when,
)

from stockweave.functions.local_time import whole_seconds_between
from stockweave.functions.money import line_revenue
from stockweave.functions.numeric import sum_or_zero
from stockweave.inventory.ledger import PAIR_KEYS, pair_history_window
from stockweave.models.facts import (
    ORDER_PRODUCT_KEY,
    STORE_PRODUCT_KEY,
    STOCK_KEY,
    latest_lines,
)
from stockweave.operators.rows import union_all
from stockweave.sales.trends import sales_date


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row count, null count and exact distinct count of every column in a single scan."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_nulls"),
            count_distinct(name).alias("n_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_snapshot_gaps(stock_counts: DataFrame, report_date: date) -> DataFrame:
    """Find date ranges with no snapshot, between each store-SKU pair's first snapshot and ``report_date``."""
    next_date = coalesce(
        lead("snapshot_date").over(pair_history_window()),
        lit(report_date + timedelta(days=1)),
    )
    return (
        stock_counts.select(*STOCK_KEY)
        .dropna()
        .filter(col("snapshot_date") <= report_date)
        .distinct()
        .select(
            *PAIR_KEYS,
            date_add("snapshot_date", 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
        )
        .withColumn("missing_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("missing_days") > 0)
    )


def summarize_late_arrivals(lines: DataFrame, allowed_seconds: int) -> DataFrame:
    """Summarize, per day and store, the lines loaded more than ``allowed_seconds`` after the order was placed.

    ``lines`` must include the ``order_ts`` and ``loaded_at`` columns.
    """
    is_late = col("delay") > allowed_seconds
    return (
        lines.dropna(subset="order_ts")
        .withColumn("delay", whole_seconds_between(col("order_ts"), col("loaded_at")))
        .groupBy(sales_date(), "store_id")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_late).alias("late_lines"),
            sum_or_zero(when(is_late, line_revenue())).alias("late_revenue"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def reconcile_deduplication(lines: DataFrame) -> DataFrame:
    """Compare daily line counts and revenue as staged and after each deduplication strategy.

    ``lines`` must include the ``order_ts`` column.
    """
    variants = {
        ("n_lines", "line_revenue"): lines,
        ("latest_lines", "latest_revenue"): latest_lines(lines, STORE_PRODUCT_KEY),
        ("dedup_lines", "dedup_revenue"): latest_lines(lines, ORDER_PRODUCT_KEY),
    }
    daily_totals = union_all(
        df.groupBy(sales_date()).agg(
            count("*").alias(count_col), F.sum(line_revenue()).alias(revenue_col)
        )
        for (count_col, revenue_col), df in variants.items()
    )
    return daily_totals.groupBy("sales_date").agg(
        *[sum_or_zero(name).alias(name) for names in variants for name in names]
    )
