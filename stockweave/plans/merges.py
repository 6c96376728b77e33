"""Incremental merges into stored tables. Each merge is published atomically and is safe to replay."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    bool_or,
    col,
    count,
    desc,
    least,
    lit,
    max_by,
    struct,
    when,
)

from stockweave.functions.local_time import start_of_local_day, utc_literal
from stockweave.functions.numeric import sum_or_zero
from stockweave.ingest.records import RecordReader
from stockweave.models.dimensions import (
    PRODUCT_ATTRIBUTES,
    product_dimension,
    updated_timestamp_column,
    store_dimension,
)
from stockweave.models.facts import (
    STOCK_KEY,
    order_facts,
    stock_facts,
    build_stored_line_facts,
    with_line_columns,
)
from stockweave.operators.joins import null_safe_lookup
from stockweave.operators.rows import first_per_key, union_all
from stockweave.operators.upsert import upsert
from stockweave.plans.reporting import store_reports
from stockweave.plans.steps import step
from stockweave.sales.trends import sales_date, sales_totals
from stockweave.sources.csv_files import Delivery
from stockweave.sources.scratch import reliable_checkpoint
from stockweave.sources.tables import Namespace, Table


def apply_delivery(
    delivery: Delivery, target: Namespace, run_time: datetime, report_date: date
) -> None:
    """Merge a delivery into the five live tables, quarantine invalid records and refresh the four reports.

    A delivery may contain any subset of the feeds. The job stops at the first failed step and is safe to rerun.
    """
    reader = RecordReader(delivery)
    with step("order_lines"):
        merge_orders(reader.rows("stg_orders"), target)
    with step("orders"):
        lines_table = target.table("order_lines")
        progress = lines_table.progress()
        target.table("orders").replace(
            order_facts(lines_table.read(), run_time), progress
        )
    with step("closing_inv_snapshot"):
        merge_stock_counts(reader.rows("stg_inventory_snapshots"), target, run_time)
    with step("dim_store"):
        _merge_master(
            store_dimension(reader.rows("stg_store_master"), run_time),
            target.table("dim_store"),
        )
    with step("dim_sku"):
        _merge_master(
            product_dimension(reader.rows("stg_sku_master"), run_time),
            target.table("dim_sku"),
        )
    with step("merge_quarantine"):
        target.table("merge_quarantine").replace(reader.faults())
    store_reports(target.spark, target.path, target.path, report_date)


def _merge_master(incoming: DataFrame, dimension: Table) -> None:
    """Upsert ``incoming`` into ``dimension`` by ``id``, ignoring rows with a null id."""
    incoming = reliable_checkpoint(incoming.dropna(subset="id"))
    if not incoming.isEmpty():
        upsert(dimension, incoming, ["id"])


def merge_product_updates(
    updates: DataFrame, target: Namespace, run_time: datetime
) -> DataFrame:
    """Merge product master updates into the stored ``dim_sku``.

    Each row stores its ``exported_at`` and ``update_id``, so a late-arriving older update never
    overwrites it. Returns the ``id`` and ``change_type`` of each upserted product.
    """
    table = target.table("dim_sku")
    version_cols = ["exported_at", "update_id"]
    latest = first_per_key(
        updates.dropna(subset="sku_id"),
        ["sku_id"],
        [desc(name) for name in version_cols],
    )
    incoming = latest.select(
        col("sku_id").alias("id"),
        *PRODUCT_ATTRIBUTES,
        updated_timestamp_column(run_time),
        *version_cols,
    )
    # A newly built dimension has no version columns yet; add them as nulls, which sort before any export.
    stored = union_all([table.read(), incoming.limit(0)])

    is_newer = struct(*version_cols) > struct(
        *[f"stored.{name}" for name in version_cols]
    )
    changes = reliable_checkpoint(
        _join_stored_rows(incoming, stored, ["id"]).filter(is_newer)
    )
    if not changes.isEmpty():
        upsert(table, changes.select(incoming.columns), ["id"])
    return changes.select("id", _change_type(PRODUCT_ATTRIBUTES))


def merge_stock_counts(
    stock_counts: DataFrame, target: Namespace, run_time: datetime
) -> DataFrame:
    """Merge recounts and new dates into the stored ``closing_inv_snapshot``, keeping the lowest count per key.

    Only the date partitions present in the input are read, and only those with changes are rewritten.
    Returns the key and ``change_type`` of each row that was inserted or updated to a lower count.
    """
    table = target.table("closing_inv_snapshot")
    incoming = reliable_checkpoint(stock_facts(stock_counts, run_time))
    stored = table.read(table.partitions_of(incoming))

    is_lower = ~least("closing_qty", "stored.closing_qty").eqNullSafe(
        col("stored.closing_qty")
    )
    changes = reliable_checkpoint(
        _join_stored_rows(incoming, stored, STOCK_KEY).filter(
            col("stored").isNull() | is_lower
        )
    )
    if not changes.isEmpty():
        upsert(table, changes.select(incoming.columns), STOCK_KEY)
    return changes.select(*STOCK_KEY, _change_type(["closing_qty"]))


def _join_stored_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each incoming row to the stored row with the same key, added as the struct column ``stored``."""
    return null_safe_lookup(
        incoming, stored.select(*keys, struct("*").alias("stored")), keys
    )


def _change_type(value_cols: Sequence[str]) -> Column:
    is_unchanged = struct(*value_cols).eqNullSafe(
        struct(*[f"stored.{name}" for name in value_cols])
    )
    change_type = (
        when(col("stored").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return change_type.alias("change_type")


def merge_orders(incoming_orders: DataFrame, target: Namespace) -> None:
    """Upsert new and corrected orders into the stored ``order_lines``, replacing all lines of each order.

    If a correction moves an order to another date, only those two date partitions are rewritten.
    Merged lines have ``origin`` set to "delivery". Lines with a null order id could never be
    replaced by a later merge, so they are written to ``lines_without_order`` instead.
    """
    table = target.table("order_lines")
    lines = reliable_checkpoint(
        build_stored_line_facts(incoming_orders, origin="delivery")
    )
    has_order_id = col("order_id").isNotNull()
    target.table("lines_without_order").replace(lines.filter(~has_order_id))
    upsert(
        table,
        lines.filter(has_order_id),
        ["order_id"],
        {"n_merges": table.progress().get("n_merges", 0) + 1},
    )


def update_daily_sales(
    staged_orders: DataFrame, target: Namespace, arrived_before: datetime | None = None
) -> None:
    """Incrementally refresh ``daily_sales`` with the lines loaded before ``arrived_before`` (default: all lines).

    The table stores the latest processed ``loaded_at`` as a watermark, along with the line count at
    that timestamp. Lines staged later may have the same timestamp, but not an earlier one. Days with
    new lines are fully recomputed, which keeps the distinct order counts exact; no other day is read
    or rewritten.
    """
    table = target.table("daily_sales")
    loaded_at = col("loaded_at")
    progress = table.progress()
    watermark = utc_literal(
        datetime.fromisoformat(progress.get("last_arrival", datetime.min.isoformat()))
    )
    lines = with_line_columns(staged_orders)
    if arrived_before:
        lines = lines.filter(loaded_at < utc_literal(arrived_before))

    load_stats = (
        lines.filter(loaded_at >= watermark)
        .groupBy("order_date_ist", loaded_at)
        .agg(count("*").alias("n_lines"))
        .groupBy(col("order_date_ist").cast("string").alias("day"))
        .agg(
            F.max(loaded_at).alias("last"),
            max_by("n_lines", loaded_at).alias("n_at_last"),
            sum_or_zero(when(loaded_at == watermark, col("n_lines"))).alias(
                "n_at_mark"
            ),
            bool_or(loaded_at > watermark).alias("has_later"),
        )
        .collect()
    )
    watermark_count_changed = sum(row.n_at_mark for row in load_stats) != progress.get(
        "n_at_last_arrival", 0
    )
    affected_days = [
        row.day for row in load_stats if row.has_later or watermark_count_changed
    ]
    if not affected_days and table.exists():
        return
    new_watermark = max((row.last for row in load_stats), default=datetime.min)
    n_at_new_watermark = sum(
        row.n_at_last for row in load_stats if row.last == new_watermark
    )

    totals = (
        lines.filter(
            (loaded_at <= utc_literal(new_watermark))
            & _order_date_filter(affected_days)
        )
        .groupBy(sales_date(), "store_id", "sku_id")
        .agg(
            *sales_totals(),
            F.min(loaded_at).alias("first_loaded_at"),
            F.max(loaded_at).alias("last_loaded_at"),
        )
    )
    table.replace_partitions(
        totals,
        affected_days,
        {
            "last_arrival": new_watermark.isoformat(),
            "n_at_last_arrival": n_at_new_watermark,
        },
    )


def _order_date_filter(days: Collection[str | None]) -> Column:
    """Build a filter on the local order dates ``days`` that allows data skipping; ``None`` matches undated lines."""
    ordered_at = col("order_ts")
    matches_null_date = ordered_at.isNull() & lit(None in days)
    dates = lit([day for day in days if day]).cast("array<date>")
    in_date_range = ordered_at.between(
        start_of_local_day(array_min(dates)), start_of_local_day(array_max(dates) + 1)
    )
    return matches_null_date | (
        in_date_range & array_contains(dates, col("order_date_ist"))
    )
