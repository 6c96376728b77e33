"""Monetary helpers. Jobs keep amounts as decimals so totals are exact regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType


def line_revenue() -> Column:
    """Return an order line's revenue, or null if its quantity or price is null."""
    return col("quantity") * col("unit_price")


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for final output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
