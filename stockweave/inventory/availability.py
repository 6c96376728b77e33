"""Stock availability: in-stock rates, stockouts, lost sales and inferred stock movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    lag,
    lead,
    row_number,
    when,
)

from stockweave.functions.numeric import (
    clamp_non_negative,
    flag,
    safe_divide,
    sum_or_zero,
    integer_divide,
)
from stockweave.inventory.ledger import (
    PAIR_KEYS,
    filter_complete_counts,
    build_daily_ledger,
    known_stock,
    pair_history_window,
)
from stockweave.models.dimensions import with_product, with_store


def is_in_stock() -> Column:
    """Check whether the closing quantity is positive. Negative counts are treated as out of stock."""
    return col("closing_qty") > 0


def compute_in_stock_rates(
    stock_counts: DataFrame, dim_store: DataFrame, dim_sku: DataFrame
) -> DataFrame:
    """Compute the in-stock rate and stock value of counted store-product pairs by day, city and category."""
    stock = with_product(
        with_store(known_stock(stock_counts), dim_store, "city"),
        dim_sku,
        "category",
        "mrp",
    )
    units = when(is_in_stock(), col("closing_qty"))
    return stock.groupBy("snapshot_date", "city", "category").agg(
        count("*").alias("n_pairs"),
        count(units).alias("n_in_stock"),
        safe_divide(count(units), count("*")).alias("in_stock_rate"),
        sum_or_zero(units).alias("stock_units"),
        sum_or_zero(units * col("mrp")).alias("stock_value"),
    )


def find_stockout_runs(stock_counts: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock days. A day without a stock count ends the run."""
    snapshot_date = col("snapshot_date")
    has_next_day_snapshot = lead(snapshot_date).over(pair_history_window()) == date_add(
        snapshot_date, 1
    )
    restocked = flag(
        has_next_day_snapshot & lead(is_in_stock()).over(pair_history_window())
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    run_key = date_sub(snapshot_date, row_number().over(pair_history_window()))
    return (
        known_stock(stock_counts)
        .withColumn("restocked", restocked)
        .filter(~is_in_stock())
        .withColumn("run", run_key)
        .groupBy(*PAIR_KEYS, "run")
        .agg(
            F.min(snapshot_date).alias("spell_start"),
            F.max(snapshot_date).alias("spell_end"),
            count("*").cast("int").alias("days_out"),
            F.max("restocked").alias("restocked"),
        )
        .drop("run")
    )


def estimate_lost_sales(order_lines: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Estimate unit sales lost to stockouts from each store-product pair's in-stock sales rate."""
    in_stock_days = col("in_days")
    stockout_days = col("out_days")
    sold_units = col("sold_units")
    expected_units = integer_divide(col("in_units") * stockout_days, in_stock_days)
    return (
        _get_snapshot_days(order_lines, stock_counts)
        .groupBy(*PAIR_KEYS)
        .agg(
            count_if(is_in_stock()).alias("in_days"),
            count_if(~is_in_stock()).alias("out_days"),
            sum_or_zero(when(is_in_stock(), sold_units)).alias("in_units"),
            sum_or_zero(when(~is_in_stock(), sold_units)).alias("out_units"),
        )
        .filter(stockout_days > 0)
        .withColumn(
            "lost_units",
            when(
                in_stock_days > 0, clamp_non_negative(expected_units - col("out_units"))
            ),
        )
    )


def infer_stock_movements(order_lines: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Infer receipts and shrinkage per store and day from stock changes that sales do not explain."""
    has_previous_day_snapshot = lag("snapshot_date").over(
        pair_history_window()
    ) == date_sub("snapshot_date", 1)
    unexplained_change = (
        col("closing_qty")
        - lag("closing_qty").over(pair_history_window())
        + col("net_units")
    )
    return (
        _get_snapshot_days(order_lines, stock_counts)
        .withColumn("movement", when(has_previous_day_snapshot, unexplained_change))
        .dropna(subset="movement")
        .groupBy("snapshot_date", "store_id")
        .agg(
            count("*").alias("n_products"),
            F.sum("net_units").alias("sold_units"),
            F.sum(clamp_non_negative("movement")).alias("received_units"),
            F.sum(clamp_non_negative(-col("movement"))).alias("missing_units"),
        )
    )


def _get_snapshot_days(order_lines: DataFrame, stock_counts: DataFrame) -> DataFrame:
    return build_daily_ledger(order_lines, filter_complete_counts(stock_counts)).filter(
        "counted"
    )
