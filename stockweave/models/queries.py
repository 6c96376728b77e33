"""Build a single model from a staging directory, write it under ``target`` and return the persisted table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockweave.defaults import RUN_TIME
from stockweave.functions.money import money_as_double
from stockweave.models.facts import LINE_COLUMNS, ORDER_PRODUCT_KEY, order_facts
from stockweave.models.price_history import build_mrp_history
from stockweave.models.star import StagedStar, denormalize_lines
from stockweave.sources.tables import Namespace


def dim_store(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and write the store dimension."""
    return _write_and_read_back(
        target, "dim_store", StagedStar(spark, data_dir, run_time).dim_store
    )


def dim_sku(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and write the product dimension."""
    return _write_and_read_back(
        target, "dim_sku", StagedStar(spark, data_dir, run_time).dim_sku
    )


def closing_inv_snapshot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and write closing stock per day, store and product, partitioned by date."""
    stock = StagedStar(spark, data_dir, run_time).model("closing_inv_snapshot")
    return _write_and_read_back(target, "closing_inv_snapshot", stock)


def orders_latest_per_store_sku(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and write the orders table from the latest sale per store and product, partitioned by date."""
    return _write_and_read_back(
        target, "orders", StagedStar(spark, data_dir, run_time).model("orders")
    )


def orders_line_dedup(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return totals for every order after deduplicating lines by order and product. The result is not persisted."""
    staged_orders = Namespace(spark, data_dir).read("stg_orders")
    return money_as_double(order_facts(staged_orders, run_time, ORDER_PRODUCT_KEY))


def order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the order line fact table, partitioned by date."""
    return _write_and_read_back(
        target, "order_lines", StagedStar(spark, data_dir).model("order_lines")
    ).select(*LINE_COLUMNS)


def order_lines_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write a denormalized order line table that analysts can query without joins."""
    star = StagedStar(spark, data_dir)
    return _write_and_read_back(
        target,
        "order_lines_star",
        denormalize_lines(star.lines, star.dim_store, star.dim_sku),
    )


def sku_mrp_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write each product's maximum retail price history with validity intervals."""
    star = StagedStar(spark, data_dir)
    return _write_and_read_back(
        target,
        "sku_mrp_history",
        build_mrp_history(star.dim_sku, star.tables.read("sku_master_updates")),
    )


def _write_and_read_back(
    target: str | None, table_name: str, df: DataFrame
) -> DataFrame:
    return money_as_double(
        Namespace.create(df.sparkSession, target).replace(table_name, df)
    )
