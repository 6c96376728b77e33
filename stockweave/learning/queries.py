"""Entry points that fit models on a directory of staging tables and return predictions.

Predictions that can be evaluated are written under ``target``. Their metrics are logged and
written to a table with the same name and a ``_quality`` suffix.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockweave.defaults import REPORT_DATE
from stockweave.learning.categories import predict_categories, held_out_accuracy
from stockweave.learning.demand import demand_forecast, forecast_errors
from stockweave.learning.stockouts import risk_quality, stockout_risk
from stockweave.learning.store_groups import store_clusters
from stockweave.models.star import StagedStar
from stockweave.sources.tables import Namespace

log = logging.getLogger(__name__)


def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    target_day: date = REPORT_DATE,
) -> DataFrame:
    """Return the next-day demand forecast, seven-day average and actual sales per store and SKU."""
    forecast = demand_forecast(StagedStar(spark, data_dir).lines, target_day)
    return _write_with_metrics(target, "demand_forecast", forecast, forecast_errors)


def predict_stockouts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    target_day: date = REPORT_DATE,
) -> DataFrame:
    """Return the stockout probability and actual outcome per store and SKU at the end of ``target_day``."""
    star = StagedStar(spark, data_dir)
    risk = stockout_risk(star.lines, star.stock_counts, target_day)
    return _write_with_metrics(target, "stockout_risk", risk, risk_quality)


def infer_sku_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a category for every SKU so that uncategorised revenue can be attributed."""
    predictions = predict_categories(StagedStar(spark, data_dir).dim_sku)
    return _write_with_metrics(target, "sku_categories", predictions, held_out_accuracy)


def cluster_stores(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster stores by category mix so that they can share assortment and inventory policies."""
    star = StagedStar(spark, data_dir)
    return store_clusters(star.lines, star.dim_sku, n_clusters)


def _write_with_metrics(
    target: str | None,
    table_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    namespace = Namespace.create(predictions.sparkSession, target)
    saved_predictions = namespace.replace(table_name, predictions)
    metrics = namespace.replace(f"{table_name}_quality", evaluate(saved_predictions))
    log.info("%s: %s", table_name, metrics.first().asDict())
    return saved_predictions
