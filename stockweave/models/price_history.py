"""Track each product's maximum retail price (MRP), which a master data refresh would otherwise overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from stockweave.operators.hot_keys import has_hot_key
from stockweave.operators.rows import union_all
from stockweave.operators.running import (
    key_total,
    last_before,
    sum_before,
    with_running_aggregates,
)


def build_mrp_history(dim_sku: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a product's MRP was unchanged.

    The dimension supplies the initial price (null ``valid_from``) and the current version is
    open-ended (null ``valid_to``). For updates with the same export time, the highest ``update_id`` is used.
    """
    required_columns = ["sku_id", "mrp"]
    initial_prices = dim_sku.select(col("id").alias("sku_id"), "mrp").dropna(
        subset=required_columns
    )
    updates = updates.dropna(subset=required_columns)
    updated_prices = updates.groupBy(
        "sku_id", col("exported_at").alias("valid_from")
    ).agg(max_by("mrp", "update_id").alias("mrp"))
    mrp = col("mrp")
    valid_from = col("valid_from")
    is_skewed = has_hot_key(updates, ["sku_id"])
    prices = with_running_aggregates(
        union_all([initial_prices, updated_prices]),
        ["sku_id"],
        [valid_from.asc_nulls_first()],
        is_skewed,
        last_mrp=last_before(mrp),
    )
    versions = with_running_aggregates(
        prices.filter(~mrp.eqNullSafe(col("last_mrp"))),
        ["sku_id"],
        [valid_from.desc_nulls_last()],
        is_skewed,
        valid_to=last_before(valid_from),
        n_newer=sum_before(lit(1)),
        n_versions=key_total(lit(1)),
    )
    version_no = (col("n_versions") - col("n_newer")).cast("int").alias("version_no")
    return versions.select("sku_id", version_no, "mrp", "valid_from", "valid_to")
