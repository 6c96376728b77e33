"""Next-day stockout prediction per store and SKU using logistic regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, lit, log1p, unix_date

from stockweave.functions.numeric import (
    clamp_non_negative,
    safe_divide,
    sum_or_zero,
    exclusive_running_sum,
)
from stockweave.inventory.ledger import (
    PAIR_KEYS,
    filter_complete_counts,
    build_daily_ledger,
)
from stockweave.learning.examples import feature_vector, deduplicate_with_weights
from stockweave.models.facts import lines_in_period
from stockweave.sources.scratch import reliable_checkpoint

# Length of the feature window, which ends the day before the predicted day.
LOOKBACK_DAYS = 7

# Probabilities are rounded to this many decimal places when computing ROC AUC.
RANKING_DECIMALS = 4


def stockout_risk(
    lines: DataFrame, stock_counts: DataFrame, target_day: date
) -> DataFrame:
    """Return the stockout probability and outcome on ``target_day`` for each store-SKU pair counted the day before.

    Trains on all earlier days where a pair has a stock count for both that day and the previous day.
    """
    counts = filter_complete_counts(stock_counts).filter(
        col("snapshot_date") <= target_day
    )
    examples = reliable_checkpoint(
        _build_examples(
            build_daily_ledger(lines_in_period(lines, before=target_day), counts)
        )
    )
    history_df = examples.filter(col("day") < target_day)
    scoring_df = examples.filter(col("day") == target_day)
    train_df = deduplicate_with_weights(
        history_df.dropna(subset="label").drop("day", *PAIR_KEYS)
    )

    weight = col("weight")
    n_examples, n_stockouts = train_df.agg(
        sum_or_zero(weight), sum_or_zero(weight * col("label"))
    ).first()
    if 0 < n_stockouts < n_examples:
        regression = LogisticRegression(
            regParam=1e-4, maxIter=30, tol=1e-4, weightCol="weight"
        )
        scoring_df = regression.fit(train_df.select("*", _features())).transform(
            scoring_df.select("*", _features())
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        probability = lit((n_stockouts + 1) / (n_examples + 2))
    actual_stockout = col("label").alias("actual_stockout")
    return scoring_df.select(
        *PAIR_KEYS,
        "prev_qty",
        probability.alias("stockout_probability"),
        actual_stockout,
    )


def _build_examples(ledger: DataFrame) -> DataFrame:
    """Build one row per pair and ``day`` following a stock count, with its label and features as of the previous day."""
    closing_qty = col("closing_qty")
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("day_number")
    lookback_window = pair_window.rangeBetween(1 - LOOKBACK_DAYS, 0)
    examples = ledger.withColumn("day_number", unix_date("snapshot_date")).select(
        *PAIR_KEYS,
        date_add("snapshot_date", 1).alias("day"),
        (F.min(closing_qty).over(pair_window.rangeBetween(1, 1)) <= 0)
        .cast("int")
        .alias("label"),
        closing_qty.alias("prev_qty"),
        clamp_non_negative(F.max(closing_qty).over(lookback_window)).alias("peak"),
        (F.sum("sold_units").over(lookback_window) / LOOKBACK_DAYS).alias("rate"),
        count_if(closing_qty <= 0).over(lookback_window).alias("days_out"),
    )
    return examples.dropna(subset="prev_qty")


def _features() -> Column:
    on_hand = clamp_non_negative("prev_qty")
    sales_rate = col("rate")
    return feature_vector(
        on_hand == 0,
        log1p(on_hand),
        log1p(sales_rate),
        sales_rate / (1 + sales_rate + on_hand),
        on_hand / (1 + col("peak")),
        col("days_out"),
    )


def risk_quality(risk: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC and Brier score of predictions with a known outcome."""
    probability = col("stockout_probability")
    label = col("actual_stockout")
    n_positives = col("out")
    n_negatives = col("stocked")
    # Rounding bounds the number of buckets that the unpartitioned window has to sort.
    score_buckets = (
        risk.dropna(subset="actual_stockout")
        .groupBy(F.round(probability, RANKING_DECIMALS).alias("level"))
        .agg(
            F.sum(label).alias("out"),
            F.sum(1 - label).alias("stocked"),
            F.sum((probability - label) ** 2).alias("squared_error"),
        )
        .withColumn(
            "outranked",
            exclusive_running_sum(n_negatives, Window.orderBy("level"))
            + n_negatives / 2,
        )
    )
    return score_buckets.agg(
        sum_or_zero(n_positives + n_negatives).alias("n_counted"),
        sum_or_zero(n_positives).alias("n_stockouts"),
        safe_divide(
            F.sum(n_positives * col("outranked")),
            F.sum(n_positives).cast("double") * F.sum(n_negatives),
        ).alias("roc_auc"),
        safe_divide(F.sum("squared_error"), F.sum(n_positives + n_negatives)).alias(
            "brier_score"
        ),
    )
