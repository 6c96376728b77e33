"""Next-day demand forecasting per store and SKU.

Each store-SKU pair's demand is modelled as a share of chain-wide demand. A linear regression, trained on
every trading day after each pair's first sale, combines its previous-day, previous-week and all-time shares.
The chain-wide total captures weekly seasonality, so weekends and outages do not distort pair-level estimates.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    sqrt,
    when,
)

from stockweave.functions.numeric import clamp_non_negative, zero_if_null
from stockweave.inventory.cover import SALES_RATE_WINDOW_DAYS
from stockweave.inventory.ledger import PAIR_KEYS
from stockweave.learning.examples import feature_vector, deduplicate_with_weights
from stockweave.models.facts import lines_in_period
from stockweave.operators.rows import literal_rows
from stockweave.sources.scratch import reliable_checkpoint

# Start of the lookback window for each share feature, as a day offset from the predicted day.
SHARE_WINDOW_STARTS = {
    "yesterday": -1,
    "week": -SALES_RATE_WINDOW_DAYS,
    "ever": Window.unboundedPreceding,
}


def demand_forecast(lines: DataFrame, target_day: date) -> DataFrame:
    """Return forecast, seven-day baseline and actual units on ``target_day`` for each pair with prior sales."""
    sales = reliable_checkpoint(
        lines_in_period(lines, before=target_day + timedelta(days=1))
        .filter(col("quantity") > 0)
        .dropna(subset=PAIR_KEYS)
        .groupBy(*PAIR_KEYS, datediff("order_date_ist", lit(target_day)).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    calendar = reliable_checkpoint(_build_trading_calendar(sales))
    return _with_prediction(
        reliable_checkpoint(_build_pair_day_features(sales, calendar)), calendar
    ).select(
        *PAIR_KEYS,
        clamp_non_negative("prediction").alias("forecast_units"),
        (col("week") / SALES_RATE_WINDOW_DAYS).alias("baseline_units"),
        col("units").alias("actual_units"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return a single row with the root mean squared error (RMSE) of the forecast and the baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_units")) ** 2))

    return forecast.agg(
        count("*").alias("n_pairs"),
        rmse("forecast_units").alias("forecast_rmse"),
        rmse("baseline_units").alias("baseline_rmse"),
    )


def _build_trading_calendar(sales: DataFrame) -> DataFrame:
    """Return trading days plus the target day (0), with row number ``place`` and daily and trailing chain-wide units."""
    chain_units = dict(
        sales.filter("day < 0")
        .groupBy("day")
        .agg(F.sum("units").cast("double"))
        .collect()
    )
    calendar = literal_rows(
        sales.sparkSession,
        [*chain_units.items(), (0, _forecast_chain_units(chain_units))],
        "day int, level double",
    )
    day_window = Window.orderBy("day")
    trailing_sums = {
        f"chain_{name}": units
        for name, units in _trailing_unit_sums("level", day_window).items()
    }
    return calendar.withColumns(
        {"place": row_number().over(day_window), **trailing_sums}
    )


def _forecast_chain_units(units_by_day: Mapping[int, float]) -> float:
    """Forecast chain-wide units by averaging the mean of the last seven trading days and the weighted same-weekday mean."""
    recent_mean = fmean([units_by_day[day] for day in sorted(units_by_day)[-7:]] or [0])
    same_weekdays = [day for day in units_by_day if day % 7 == 0]
    if not same_weekdays:
        return recent_mean
    # Downweight older weeks so that the forecast does not lag behind sales growth.
    weekday_mean = sum(units_by_day[day] / day**2 for day in same_weekdays) / sum(
        1 / day**2 for day in same_weekdays
    )
    return fmean([recent_mean, weekday_mean])


def _build_pair_day_features(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build one row per pair and trading day after its first sale, with daily ``units`` and trailing sums."""
    # The calendar has one row per day, so it is small enough to broadcast.
    day_index = broadcast(calendar.select("day", "place"))
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("day")
    next_sale_index = (
        lead("place", default=calendar.count() + 1).over(pair_window).alias("following")
    )
    sale_intervals = sales.join(day_index, "day").select(
        *PAIR_KEYS, "units", col("place").alias("sold_at"), next_sale_index
    )
    pair_days = sale_intervals.withColumn(
        "place", explode(sequence("sold_at", col("following") - 1))
    ).join(day_index, "place")
    pair_days = pair_days.select(
        *PAIR_KEYS,
        "day",
        zero_if_null(when(col("place") == col("sold_at"), col("units"))).alias("units"),
    )
    return pair_days.withColumns(_trailing_unit_sums("units", pair_window)).filter(
        "ever > 0"
    )


def _trailing_unit_sums(units_col: str, window: WindowSpec) -> dict[str, Column]:
    return {
        name: zero_if_null(F.sum(units_col).over(window.rangeBetween(start, -1)))
        for name, start in SHARE_WINDOW_STARTS.items()
    }


def _with_prediction(pair_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Train on earlier days and predict the target day, falling back to the baseline with fewer than two trading days."""
    scoring_df, train_df = pair_days.filter("day = 0"), deduplicate_with_weights(
        pair_days.filter("day < 0").drop(*PAIR_KEYS)
    )
    if train_df.isEmpty():
        return scoring_df.withColumn("prediction", col("week") / SALES_RATE_WINDOW_DAYS)

    estimates = [
        col(name) * col("level") / greatest(f"chain_{name}", lit(1))
        for name in SHARE_WINDOW_STARTS
    ]
    # Slow movers have noisy shares; the last feature lets the model shrink them towards the mean.
    features = feature_vector(*estimates, 1 / (1 + estimates[-1]))
    scoring_df, train_df = (
        df.join(broadcast(calendar), "day").select("*", features)
        for df in (scoring_df, train_df)
    )
    # Give later days more weight because, like the target day, their features use a longer history.
    train_df = train_df.withColumn("weight", col("weight") * col("place") ** 2)
    regression = LinearRegression(
        solver="normal", regParam=1e-3, labelCol="units", weightCol="weight"
    )
    return regression.fit(train_df).transform(scoring_df)
