"""Store demand: planned store-product pairs and their eligibility for transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lower, when

from stockweave.allocation.inputs import PAIR_KEYS
from stockweave.functions.numeric import flag
from stockweave.operators.joins import with_merge_hint


def get_planned_pairs(base: DataFrame) -> DataFrame:
    """Return the distinct store-product pairs in the base table."""
    return base.select(*PAIR_KEYS).distinct()


def summarize_po_status(purchase_orders: DataFrame) -> DataFrame:
    """Aggregate purchase orders per pair into a row count and flags for open and closed orders."""
    status = lower("validation_status")
    return purchase_orders.groupBy(*PAIR_KEYS).agg(
        count("*").alias("po_row_cnt"),
        flag(bool_or(status == "open")).alias("has_open_po"),
        flag(bool_or(status == "closed")).alias("has_closed_po"),
    )


def compute_pair_eligibility(base: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Return each planned pair with its purchase order status; pairs with an open order are ineligible."""
    has_open_po = col("has_open_po") == 1
    has_closed_po = col("has_closed_po") == 1
    overall_status = (
        when(has_open_po, "OPEN")
        .when(has_closed_po, "CLOSED")
        .when(col("po_row_cnt") > 0, "OTHER")
    )
    return (
        get_planned_pairs(base)
        .join(with_merge_hint(summarize_po_status(purchase_orders)), PAIR_KEYS, "left")
        .select(
            *PAIR_KEYS,
            "po_row_cnt",
            flag(has_open_po).alias("has_open_po"),
            flag(has_closed_po).alias("has_closed_po"),
            overall_status.otherwise("NO_PO_ROW").alias("base_validation_status"),
            (1 - flag(has_open_po)).alias("eligible"),
        )
    )
