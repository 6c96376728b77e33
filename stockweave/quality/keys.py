"""Key checks: null and duplicate keys, conflicting attributes and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    min_by,
    struct,
    trim,
    upper,
    when,
)

from stockweave.functions.money import line_revenue
from stockweave.functions.numeric import flag, sum_or_zero
from stockweave.functions.text import is_not_blank, surrogate_key
from stockweave.operators.joins import lookup
from stockweave.operators.rows import union_with_table_name
from stockweave.sources.schemas import WAREHOUSE_SLOTS


def find_key_violations(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the primary key values that are null or duplicated.

    For a surrogate key, pass its source columns. Rows are grouped by those columns, so the key
    string is only built for violations.
    """
    key_value = col("key_value")
    return (
        _count_rows_per_key(df, key_cols)
        .filter(col("is_null") | (col("n_rows") > 1))
        .groupBy(surrogate_key(*key_cols).alias("key_value"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn(
            "problem", when(key_value.isNull(), "null_key").otherwise("repeated_key")
        )
    )


def summarize_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return a single row with the table's row, distinct key, null key and duplicate key counts."""
    is_null = col("is_null")
    return _count_rows_per_key(df, key_cols).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        count_if(~is_null).alias("n_keys"),
        sum_or_zero(when(is_null, col("n_rows"))).alias("n_null_keys"),
        count_if(~is_null & (col("n_rows") > 1)).alias("n_repeated_keys"),
    )


def _count_rows_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    is_null = reduce(or_, [col(name).isNull() for name in key_cols])
    return df.groupBy(*key_cols).agg(
        count("*").alias("n_rows"), is_null.alias("is_null")
    )


def find_conflicting_attributes(
    master: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the ids and columns where duplicate master rows conflict. Null counts as a distinct value."""
    stringified = master.dropna(subset=key).select(
        col(key).alias("id"), *[col(c).cast("string") for c in attributes]
    )
    return (
        stringified.unpivot("id", list(attributes), "column_name", "value")
        .groupBy("id", "column_name", "value")
        .count()
        .groupBy("id", "column_name")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_values"))
        .filter(col("n_values") > 1)
    )


def find_orphan_lines(
    lines: DataFrame, store_master: DataFrame, sku_master: DataFrame
) -> DataFrame:
    """Return order lines whose store or product is missing from its master table, with their revenue."""
    for key, master, match_col in (
        ("store_id", store_master, "store_found"),
        ("sku_id", sku_master, "sku_found"),
    ):
        lines = lookup(
            lines, master.select(key).distinct().withColumn(match_col, lit(True)), [key]
        )
    missing_store = col("store_found").isNull()
    missing_sku = col("sku_found").isNull()
    return lines.filter(missing_store | missing_sku).select(
        "order_id",
        "store_id",
        "sku_id",
        flag(missing_store).alias("missing_store"),
        flag(missing_sku).alias("missing_sku"),
        line_revenue().alias("revenue"),
    )


def find_unknown_warehouses(
    selection: DataFrame,
    store_links: DataFrame,
    purchase_orders: DataFrame,
    stock_lots: DataFrame,
) -> DataFrame:
    """Return warehouse ids in the planning tables that have no stock lots.

    ``likely_mh_id`` suggests a known id that matches after trimming and upper-casing.
    """
    slot_ids = explode(array(*WAREHOUSE_SLOTS)).alias("mh_id")
    references = union_with_table_name(
        {
            "final_sec_mh_selection": selection.select(slot_ids),
            "store_master_live": store_links.select(slot_ids),
            "po_base_table": purchase_orders.select("mh_id"),
        }
    )
    known_ids = (
        stock_lots.filter(lower("store_type") == "warehouse")
        .select(col("store_id").alias("mh_id"))
        .distinct()
    )
    normalized_id = upper(trim("mh_id")).alias("tidy_id")
    shortest_id = min_by("mh_id", struct(length("mh_id"), "mh_id"))
    return (
        references.filter(is_not_blank("mh_id"))
        .groupBy("table_name", "mh_id")
        .agg(count("*").alias("n_mentions"))
        .join(known_ids, "mh_id", "left_anti")
        .select("*", normalized_id)
        .join(
            known_ids.groupBy(normalized_id).agg(shortest_id.alias("likely_mh_id")),
            "tidy_id",
            "left",
        )
        .select("table_name", "mh_id", "n_mentions", "likely_mh_id")
    )
