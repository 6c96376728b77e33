"""Entry points that run a job on a directory of tables and return the output written to ``target``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stockweave.allocation.inputs import EDGE_KEYS, PlanningInputs
from stockweave.allocation.two_pass import allocate
from stockweave.defaults import FIRST_LOAD_CUTOFF, REPORT_DATE, RUN_TIME
from stockweave.functions.local_time import utc_literal
from stockweave.functions.money import money_as_double
from stockweave.ingest.records import RecordReader
from stockweave.models.dimensions import PRODUCT_ATTRIBUTES
from stockweave.models.facts import STOCK_KEY
from stockweave.models.star import StagedStar
from stockweave.operators.joins import null_safe_lookup
from stockweave.operators.rows import union_all
from stockweave.plans import merges, replenishment
from stockweave.plans.live_build import build_star
from stockweave.sources.csv_files import Delivery
from stockweave.sources.scratch import new_scratch_path
from stockweave.sources.tables import Namespace


def build_live_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the star schema twice in the same target and return the key report of the second run."""
    target = target or new_scratch_path(spark)
    build_star(spark, data_dir, target, run_time)
    return build_star(spark, data_dir, target, run_time)


def alloc_rca(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Allocate warehouse stock to stores and return the balances and allocation reason for each edge."""
    inputs = PlanningInputs.read(Namespace(spark, data_dir))
    return replenishment.write_allocation(
        inputs, Namespace.create(spark, target), run_date
    )


def requirement_from_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    report_date: date = REPORT_DATE,
    target_days: int = replenishment.TARGET_COVER_DAYS,
) -> DataFrame:
    """Compute the units that each store needs to reach ``target_days`` of cover."""
    star = StagedStar(spark, data_dir)
    tables = Namespace.create(spark, target)
    return replenishment.write_requirement(
        star.lines, star.stock_counts, tables, report_date, target_days
    )


def allocate_from_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Derive requirements from sales and store stock, then allocate warehouse stock to them."""
    tables = Namespace.create(spark, target)
    requirement = requirement_from_sales(spark, data_dir, tables.path, run_date)
    inputs = PlanningInputs.read(Namespace(spark, data_dir), requirement)
    allocation = replenishment.write_allocation(inputs, tables, run_date)
    return allocation.select(
        *EDGE_KEYS,
        "requirement",
        "desired_alloc",
        "final_alloc",
        "store_unmet",
        "reason",
    )


def transfer_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Write and return each warehouse's transfer lines for ``run_date``."""
    allocation = allocate(PlanningInputs.read(Namespace(spark, data_dir)), run_date)
    return replenishment.issue_transfers(
        allocation, Namespace.create(spark, target), run_date
    )


def upsert_dim_sku(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the product dimension, upsert the product master updates and return each row with its change type."""
    star = StagedStar(spark, data_dir, run_time)
    tables = Namespace.create(spark, target)
    tables.table("dim_sku").replace(star.dim_sku.dropna(subset="id"))
    changes = merges.merge_product_updates(
        star.tables.read("sku_master_updates"), tables, run_time
    )
    stored = tables.read("dim_sku")
    exported_at = (
        col("exported_at")
        if "exported_at" in stored.columns
        else lit(None).cast("timestamp_ntz")
    )
    products = stored.select(
        "id", *PRODUCT_ATTRIBUTES, exported_at.alias("exported_at")
    )
    return money_as_double(_with_change_type(products, changes, ["id"]))


def merge_late_snapshots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the closing stock, merge in the CSV delivery's counts and return each row with its change type."""
    tables = Namespace.create(spark, target)
    tables.table("closing_inv_snapshot").replace(
        StagedStar(spark, data_dir, run_time).model("closing_inv_snapshot")
    )
    changes = merges.merge_stock_counts(
        _read_delivered_table(spark, data_dir, "stg_inventory_snapshots"),
        tables,
        run_time,
    )
    return _with_change_type(
        tables.read("closing_inv_snapshot").select(*STOCK_KEY, "closing_qty"),
        changes,
        STOCK_KEY,
    )


def merge_resent_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the order lines, merge in the CSV delivery's orders and return each line with its origin."""
    tables = Namespace.create(spark, target)
    tables.table("order_lines").replace(
        StagedStar(spark, data_dir).model("order_lines")
    )
    merges.merge_orders(_read_delivered_table(spark, data_dir, "stg_orders"), tables)
    return money_as_double(tables.read("order_lines").drop("order_ts"))


def refresh_daily_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Write daily sales as of ``cutoff``, refresh them with later lines and return each row with its change type."""
    staged = Namespace(spark, data_dir).read("stg_orders")
    tables = Namespace.create(spark, target)
    merges.update_daily_sales(staged, tables, arrived_before=cutoff)
    merges.update_daily_sales(staged, tables)
    change_type = (
        when(col("first_loaded_at") >= utc_literal(cutoff), "inserted")
        .when(col("last_loaded_at") >= utc_literal(cutoff), "updated")
        .otherwise("unchanged")
    )
    daily_sales = tables.read("daily_sales").withColumn("change_type", change_type)
    return money_as_double(daily_sales.drop("first_loaded_at", "last_loaded_at"))


def _read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_records(Namespace(spark, data_dir).read("csv_records"))


def _read_delivered_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return RecordReader(_read_delivery(spark, data_dir)).rows(table_name)


def _with_change_type(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return null_safe_lookup(stored, changes, keys).fillna("unchanged", "change_type")
