"""Outlier detection for selling prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from stockweave.functions.numeric import sum_or_zero
from stockweave.operators.joins import lookup
from stockweave.operators.rows import first_per_key
from stockweave.sources.scratch import reliable_checkpoint


def find_price_outliers(lines: DataFrame, factor: int) -> DataFrame:
    """Return prices that are more than ``factor`` times above or below the product's modal price.

    The modal price is the positive price on the most order lines; ties go to the highest price.
    ``revenue_gap`` is the revenue at the modal price minus the actual revenue.
    """
    price = col("unit_price")
    modal_price = col("usual_price")
    price_counts = reliable_checkpoint(
        lines.dropna(subset=["sku_id", "unit_price"])
        .groupBy("sku_id", "unit_price")
        .agg(count("*").alias("n_lines"), sum_or_zero("quantity").alias("units"))
    )
    modal_prices = first_per_key(
        price_counts.filter(price > 0), ["sku_id"], [desc("n_lines"), price.desc()]
    )
    return (
        lookup(
            price_counts,
            modal_prices.select("sku_id", price.alias("usual_price")),
            ["sku_id"],
            "inner",
        )
        .filter((price > modal_price * factor) | (price * factor < modal_price))
        .withColumn("revenue_gap", (modal_price - price) * col("units"))
    )
