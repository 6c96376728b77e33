"""Entry points that run data quality checks on a directory of staging and planning tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockweave.allocation.inputs import EDGE_KEYS, PlanningInputs
from stockweave.allocation.two_pass import allocate
from stockweave.defaults import REPORT_DATE
from stockweave.functions.money import money_as_double
from stockweave.ingest.feeds import STAGING_TABLES
from stockweave.models.dimensions import PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES
from stockweave.models.star import LIVE_MODELS, StagedStar
from stockweave.operators.rows import union_with_table_name
from stockweave.quality import balances, completeness, keys, prices
from stockweave.sources.scratch import reliable_checkpoint
from stockweave.sources.tables import Namespace
from stockweave.sources.task_sizes import bounded_tasks


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary key violations in the five live tables."""
    star = StagedStar(spark, data_dir)
    violations = {
        model.name: keys.find_key_violations(star.model(model.name), *model.key)
        for model in LIVE_MODELS
    }
    with bounded_tasks(spark):
        return reliable_checkpoint(union_with_table_name(violations))


def check_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that reference an unknown store or product."""
    star = StagedStar(spark, data_dir)
    masters = map(star.tables.read, ("stg_store_master", "stg_sku_master"))
    return money_as_double(keys.find_orphan_lines(star.lines, *masters))


def check_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicts between duplicate master rows, which the dimension builds resolve silently."""
    tables = Namespace(spark, data_dir)
    masters = {
        "stg_store_master": ("store_id", STORE_ATTRIBUTES),
        "stg_sku_master": ("sku_id", PRODUCT_ATTRIBUTES),
    }
    return union_with_table_name(
        {
            name: keys.find_conflicting_attributes(tables.read(name), *columns)
            for name, columns in masters.items()
        }
    )


def check_warehouse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse ids that will not match any stock during allocation."""
    table_names = (
        "final_sec_mh_selection",
        "store_master_live",
        "po_base_table",
        "expiry_raw_data_summary",
    )
    return keys.find_unknown_warehouses(
        *map(Namespace(spark, data_dir).read, table_names)
    )


def check_snapshot_gaps(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return snapshot gaps that would leave a store and product out of the stock cover report."""
    return completeness.find_snapshot_gaps(
        StagedStar(spark, data_dir).stock_counts, report_date
    )


def check_late_lines(
    spark: SparkSession, data_dir: str, allowed_seconds: int = 3600
) -> DataFrame:
    """Summarize late-arriving order lines per store and day."""
    return money_as_double(
        completeness.summarize_late_arrivals(
            StagedStar(spark, data_dir).lines, allowed_seconds
        )
    )


def check_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 3
) -> DataFrame:
    """Return selling prices far from the product's modal price, with their revenue impact."""
    return money_as_double(
        prices.find_price_outliers(StagedStar(spark, data_dir).lines, factor)
    )


def check_allocation_balances(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Validate the allocation against available stock, requirements and allowed pairs."""
    inputs = PlanningInputs.read(Namespace(spark, data_dir))
    return balances.allocation_audit(
        reliable_checkpoint(
            allocate(inputs, run_date).select(*EDGE_KEYS, "final_alloc")
        ),
        inputs,
        run_date,
    )


def reconcile_orders_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily line count and revenue that each of the two orders tables retains after deduplication."""
    return money_as_double(
        completeness.reconcile_deduplication(StagedStar(spark, data_dir).lines)
    )


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for every staging column."""
    tables = Namespace(spark, data_dir)
    return union_with_table_name(
        {
            name: completeness.profile_columns(tables.read(name))
            for name in STAGING_TABLES
        }
    )
