"""Ingestion job that overwrites the four staging tables with a delivery of CSV files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from stockweave.ingest.feeds import FEEDS, STAGING_TABLES
from stockweave.ingest.records import (
    RecordReader,
    get_accepted_rows,
    get_invalid_records,
)
from stockweave.operators.rows import literal_rows, union_all
from stockweave.plans.steps import run_concurrently, step
from stockweave.sources.csv_files import Delivery
from stockweave.sources.scratch import reliable_checkpoint, persisted
from stockweave.sources.tables import Namespace

log = logging.getLogger(__name__)

_LOAD_REPORT_SCHEMA = "table_name string, n_records bigint, n_refused bigint, n_rows bigint, n_null_values bigint"


class IncompleteDelivery(ValueError):
    """Raised when a delivery has no files for the feeds listed in ``missing``."""

    def __init__(self, missing: list[str]):
        super().__init__(
            f"nothing was loaded, because the delivery has no file of {', '.join(missing)}"
        )
        self.missing = missing


class _LoadResult(NamedTuple):
    faults: DataFrame
    counts: tuple[int, ...]


def load_csv_files(
    spark: SparkSession, source: str, target: str, allow_missing_feeds: bool = False
) -> DataFrame:
    """Load the CSV files under ``source`` into the namespace ``target``; see :func:`load_delivery`."""
    with step("finding files"):
        delivery = Delivery.from_files(spark, source, FEEDS)
    return load_delivery(delivery, Namespace.create(spark, target), allow_missing_feeds)


def load_delivery(
    delivery: Delivery, target: Namespace, allow_missing_feeds: bool = False
) -> DataFrame:
    """Overwrite the staging tables and the ``quarantine`` table of invalid records.

    A late or misnamed export would empty its table, so a delivery with a missing feed raises
    :class:`IncompleteDelivery` before anything is written, unless ``allow_missing_feeds`` is set.

    Returns the stored ``load_report``: counts of received records, rejected records, loaded rows
    and null values per staging table.
    """
    if not allow_missing_feeds and (missing := delivery.lacks(FEEDS)):
        raise IncompleteDelivery(missing)
    reader = RecordReader(delivery)
    results = run_concurrently(
        target.spark,
        STAGING_TABLES,
        lambda name: _load_table(reader.parse(name), target, name),
    )
    with step("quarantine"):
        target.table("quarantine").replace(
            union_all(result.faults for result in results.values())
        )
    with step("load_report"):
        report = literal_rows(
            target.spark,
            [(name, *result.counts) for name, result in results.items()],
            _LOAD_REPORT_SCHEMA,
        )
        return target.replace("load_report", report.coalesce(1))


def _load_table(records: DataFrame, target: Namespace, name: str) -> _LoadResult:
    """Overwrite one staging table and return its invalid records and load report counts."""
    is_accepted = col("refused") == 0
    null_count_expr = sum(
        count_if(is_accepted & col(column).isNull())
        for column in STAGING_TABLES[name].schema.names
    )
    # Parsing dominates the cost, so persist the records until the counts and invalid records are computed.
    with persisted(records):
        target.table(name).replace(get_accepted_rows(records))
        # An Observation on the write would avoid this pass, but makes Spark ML models fail later in the session.
        n_records, n_rows, n_nulls = records.agg(
            count("*"), count_if(is_accepted), null_count_expr
        ).first()
        invalid_records = reliable_checkpoint(get_invalid_records(records))

    level = logging.INFO if n_rows == n_records > 0 else logging.WARNING
    log.log(
        level,
        "%s: loaded %d rows, refused %d records",
        name,
        n_rows,
        n_records - n_rows,
    )
    return _LoadResult(
        invalid_records, (n_records, n_records - n_rows, n_rows, n_nulls)
    )
