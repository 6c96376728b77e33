"""Sales trends: daily totals, revenue drop attribution, week-over-week comparisons and hourly order volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    dense_rank,
    explode,
    hour,
    lag,
    when,
)

from stockweave.functions.local_time import local_time
from stockweave.functions.money import line_revenue
from stockweave.functions.numeric import flag, safe_divide, sum_or_zero
from stockweave.models.dimensions import with_product, with_store
from stockweave.models.facts import lines_in_period

# A day is flagged when revenue falls by more than this fraction of the previous day's revenue.
DROP_THRESHOLD = Decimal("0.20")

_WEEKLY_MEASURES = ("week1_units", "week2_units", "week1_revenue", "week2_revenue")


def sales_date() -> Column:
    """Return the local order date aliased as ``sales_date``."""
    return col("order_date_ist").alias("sales_date")


def sales_totals() -> list[Column]:
    """Return aggregate expressions for the exact distinct order count, total units and total revenue."""
    return [
        count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_units"),
        F.sum(line_revenue()).alias("total_revenue"),
    ]


def with_drop_flag(daily_totals: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Flag drops in ``total_revenue`` above ``DROP_THRESHOLD``, relative to the previous day with order lines."""
    prev_revenue = col("prev_day_revenue")
    is_drop = (prev_revenue > 0) & (
        prev_revenue - col("total_revenue") > prev_revenue * DROP_THRESHOLD
    )
    with_prev_revenue = daily_totals.withColumn(
        "prev_day_revenue", lag("total_revenue").over(_daily_window(per))
    )
    return with_prev_revenue.withColumn("is_20_pct_drop_flag", flag(is_drop))


def _daily_window(per: Sequence[str] = ()) -> WindowSpec:
    """Return a date-ordered window over daily totals. Even unpartitioned, it holds only one row per day."""
    return Window.partitionBy(*per).orderBy(asc_nulls_last("sales_date"))


def daily_trend(lines: DataFrame) -> DataFrame:
    """Return chain-wide totals and the drop flag per local date. Null dates are grouped in the last row."""
    daily_totals = lines.groupBy(sales_date()).agg(*sales_totals())
    return with_drop_flag(daily_totals).orderBy(asc_nulls_last("sales_date"))


def daily_trend_per_store(lines: DataFrame) -> DataFrame:
    """Return totals and the drop flag per store and day, exposing outages that chain-wide totals hide."""
    daily_totals = (
        lines.dropna(subset="order_date_ist")
        .groupBy("store_id", sales_date())
        .agg(*sales_totals())
    )
    return with_drop_flag(daily_totals, per=["store_id"])


def drop_contributions(
    lines: DataFrame, dim_store: DataFrame, dim_sku: DataFrame
) -> DataFrame:
    """Return each city and category's share of the revenue drop on each flagged day.

    A cheap first pass finds the flagged days, so only those days and their preceding days are broken down.
    """
    daily_totals = (
        lines.dropna(subset="order_date_ist")
        .groupBy(sales_date())
        .agg(F.sum(line_revenue()).alias("total_revenue"))
    )
    comparison_dates = (
        with_drop_flag(daily_totals)
        .withColumn("prev_date", lag("sales_date").over(_daily_window()))
        .filter(col("is_20_pct_drop_flag") == 1)
        .select(
            "sales_date",
            "prev_date",
            (col("prev_day_revenue") - col("total_revenue"))
            .cast("double")
            .alias("chain_drop"),
            explode(array("sales_date", "prev_date")).alias("order_date_ist"),
        )
    )
    group_cols = ["sales_date", "prev_date", "chain_drop"]
    is_flagged_day = col("order_date_ist") == col("sales_date")
    # Safe to broadcast: comparison_dates has at most two rows per calendar day.
    product_revenue = (
        with_store(
            lines.join(broadcast(comparison_dates), "order_date_ist"), dim_store, "city"
        )
        .groupBy(*group_cols, "city", "sku_id")
        .agg(
            F.sum(when(~is_flagged_day, line_revenue())).alias("prev_revenue"),
            F.sum(when(is_flagged_day, line_revenue())).alias("revenue"),
        )
    )
    return (
        with_product(product_revenue, dim_sku, "category")
        .groupBy(*group_cols, "city", "category")
        .agg(
            sum_or_zero("prev_revenue").alias("prev_revenue"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .select(
            "sales_date",
            "city",
            "category",
            "prev_date",
            "prev_revenue",
            "revenue",
            safe_divide(col("prev_revenue") - col("revenue"), col("chain_drop")).alias(
                "share_of_drop"
            ),
        )
    )


def week_over_week(lines: DataFrame, dim_sku: DataFrame, first_day: date) -> DataFrame:
    """Compare units and revenue per store and category between the week starting ``first_day`` and the next."""
    week1_revenue = col("week1_revenue")
    week2_revenue = col("week2_revenue")
    return (
        with_product(
            _aggregate_two_weeks(lines, first_day, "store_id", "sku_id"),
            dim_sku,
            "category",
        )
        .groupBy("store_id", "category")
        .agg(*[F.sum(name).alias(name) for name in _WEEKLY_MEASURES])
        .withColumn(
            "revenue_ratio",
            when(week1_revenue > 0, safe_divide(week2_revenue, week1_revenue)),
        )
    )


def weekly_revenue_bridge(
    lines: DataFrame, dim_sku: DataFrame, first_day: date
) -> DataFrame:
    """Decompose each category's revenue change between the week starting ``first_day`` and the next.

    For products with positive units in both weeks, ``volume_effect`` is the change in units times
    the first week's average price, and ``price_effect`` is the remainder. All other products
    contribute to ``range_effect``. Lines with a null price are excluded.
    """
    week1_units, week2_units, week1_revenue, week2_revenue = map(col, _WEEKLY_MEASURES)
    revenue_change = week2_revenue - week1_revenue
    sold_in_both = (week1_units > 0) & (week2_units > 0)
    volume_effect = safe_divide(week1_revenue, week1_units) * (
        week2_units - week1_units
    )
    product_totals = _aggregate_two_weeks(
        lines.dropna(subset="unit_price"), first_day, "sku_id"
    )
    return (
        with_product(product_totals, dim_sku, "category")
        .groupBy("category")
        .agg(
            F.sum(week1_revenue).alias("week1_revenue"),
            F.sum(week2_revenue).alias("week2_revenue"),
            sum_or_zero(when(sold_in_both, volume_effect)).alias("volume_effect"),
            sum_or_zero(when(sold_in_both, revenue_change - volume_effect)).alias(
                "price_effect"
            ),
            sum_or_zero(when(~sold_in_both, revenue_change)).alias("range_effect"),
        )
    )


def _aggregate_two_weeks(
    lines: DataFrame, first_day: date, *group_cols: str
) -> DataFrame:
    in_week1 = col("order_date_ist") < first_day + timedelta(weeks=1)
    measures = [
        when(in_week, value)
        for value in (col("quantity"), line_revenue())
        for in_week in (in_week1, ~in_week1)
    ]
    return (
        lines_in_period(lines, since=first_day, before=first_day + timedelta(weeks=2))
        .groupBy(*group_cols)
        .agg(
            *[
                sum_or_zero(measure).alias(name)
                for name, measure in zip(_WEEKLY_MEASURES, measures)
            ]
        )
    )


def hourly_workload(lines: DataFrame) -> DataFrame:
    """Return total, average and peak order counts across trading days, per store and local hour of day.

    An order is counted once per store, at the timestamp of its earliest line there. A store's trading
    days are the days with at least one order. ``lines`` must include ``order_ts``.
    """
    placed_at = col("placed_at")
    n_orders = col("n_orders")
    # Each window partition has one row per hour, so its size is bounded by the date range.
    store_window = Window.partitionBy("store_id")
    return (
        lines.dropna(subset=["store_id", "order_id", "order_ts"])
        .groupBy("store_id", "order_id")
        .agg(local_time(F.min("order_ts")).alias("placed_at"))
        .groupBy(
            "store_id",
            placed_at.cast("date").alias("day"),
            hour(placed_at).alias("hour_of_day"),
        )
        .agg(count("*").alias("n_orders"))
        .withColumn("day_number", dense_rank().over(store_window.orderBy("day")))
        .withColumn("trading_days", F.max("day_number").over(store_window))
        .groupBy("store_id", "hour_of_day", "trading_days")
        .agg(
            F.sum(n_orders).alias("total_orders"),
            (F.sum(n_orders) / col("trading_days")).alias("avg_orders"),
            F.max(n_orders).alias("peak_orders"),
        )
    )
