"""Replenishment jobs that compute store requirements, allocate stock and issue transfer orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockweave.allocation.inputs import PlanningInputs
from stockweave.allocation.transfers import build_transfer_lines
from stockweave.allocation.two_pass import allocate
from stockweave.functions.text import safe_folder_name
from stockweave.inventory.cover import compute_replenishment_requirement
from stockweave.plans.steps import step
from stockweave.quality.balances import allocation_audit
from stockweave.sources.tables import Namespace

ALLOCATION_TABLE = "to_network_allocation_rca"
AUDIT_TABLE = "allocation_audit"
REQUIREMENT_TABLE = "requirement_from_sales"
TRANSFER_TABLE = "transfer_orders"

TARGET_COVER_DAYS = 7


def replenish(inputs: PlanningInputs, target: Namespace, run_date: date) -> DataFrame:
    """Write the allocation and its audit, then issue and return the transfers; raise if the audit finds violations."""
    allocation = write_allocation(inputs, target, run_date)
    with step(AUDIT_TABLE):
        audit = target.replace(
            AUDIT_TABLE, allocation_audit(allocation, inputs, run_date)
        )
        if failed_check := audit.filter(col("n_violations") > 0).first():
            raise ValueError(
                f"the allocation breaks the rule {failed_check.rule} in {failed_check.n_violations} cases"
            )
    return issue_transfers(allocation, target, run_date)


def write_requirement(
    lines: DataFrame,
    stock_counts: DataFrame,
    target: Namespace,
    report_date: date,
    target_days: int = TARGET_COVER_DAYS,
) -> DataFrame:
    """Derive requirements from sales and stock, overwrite the requirement table and return the stored rows."""
    with step(REQUIREMENT_TABLE):
        return target.replace(
            REQUIREMENT_TABLE,
            compute_replenishment_requirement(
                lines, stock_counts, report_date, target_days
            ),
        )


def write_allocation(
    inputs: PlanningInputs, target: Namespace, run_date: date
) -> DataFrame:
    """Allocate stock, overwrite the allocation table and return the stored rows."""
    with step(ALLOCATION_TABLE):
        return target.replace(ALLOCATION_TABLE, allocate(inputs, run_date))


def issue_transfers(
    allocation: DataFrame, target: Namespace, run_date: date
) -> DataFrame:
    """Overwrite the transfer lines for ``run_date``, partitioned by warehouse; other run dates are preserved.

    Partition directories use a sanitized copy of ``mh_id``, so the id itself is stored unchanged.
    """
    lines = build_transfer_lines(allocation.filter(col("run_date") == run_date))
    table = target.table(TRANSFER_TABLE)
    with step(TRANSFER_TABLE):
        table.replace_partitions(
            lines.withColumn("warehouse", safe_folder_name(col("mh_id"))), [run_date]
        )
    return table.read([run_date]).select(lines.columns)
