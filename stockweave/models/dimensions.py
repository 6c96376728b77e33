"""Build the store and product dimensions and join them to facts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lower

from stockweave.functions.local_time import local_time, utc_literal
from stockweave.operators.joins import lookup
from stockweave.operators.rows import first_per_key

STORE_ATTRIBUTES = ("name", "city", "region", "launched_on")
PRODUCT_ATTRIBUTES = ("name", "category", "mrp", "pack_size")


def updated_timestamp_column(run_time: datetime) -> Column:
    """Return the ``updated_timestamp`` column, which holds the table's build time in local time."""
    return local_time(utc_literal(run_time)).alias("updated_timestamp")


def store_dimension(store_master: DataFrame, run_time: datetime) -> DataFrame:
    """Build the store dimension, deduplicating the master data by ``store_id``."""
    return _build_dimension(store_master, "store_id", STORE_ATTRIBUTES, run_time)


def product_dimension(sku_master: DataFrame, run_time: datetime) -> DataFrame:
    """Build the product dimension, deduplicating the master data by ``sku_id``."""
    return _build_dimension(sku_master, "sku_id", PRODUCT_ATTRIBUTES, run_time)


def _build_dimension(
    master: DataFrame, key: str, attributes: Sequence[str], run_time: datetime
) -> DataFrame:
    """Deduplicate ``master`` by ``key`` and select the dimension columns.

    The source does not indicate which duplicate is correct, so order by every attribute for a deterministic result.
    """
    deduplicated = first_per_key(
        master, [key], [asc_nulls_last(name) for name in attributes]
    )
    return deduplicated.select(
        col(key).alias("id"), *attributes, updated_timestamp_column(run_time)
    )


def with_store(df: DataFrame, dim_store: DataFrame, *attributes: str) -> DataFrame:
    """Left join store attributes on ``store_id``; unmatched rows get nulls."""
    return lookup(
        df, dim_store.select(col("id").alias("store_id"), *attributes), ["store_id"]
    )


def with_product(df: DataFrame, dim_sku: DataFrame, *attributes: str) -> DataFrame:
    """Left join product attributes on ``sku_id``; unmatched rows get nulls.

    The category is lowercased because its casing is inconsistent in the master data.
    """
    products = dim_sku.withColumn("category", lower("category"))
    return lookup(
        df, products.select(col("id").alias("sku_id"), *attributes), ["sku_id"]
    )
