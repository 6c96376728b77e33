"""Queries that read and inspect a delivery stored in the ``csv_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockweave.functions.money import money_as_double
from stockweave.ingest.headers import extract_header_fields, detect_order_schema_drift
from stockweave.ingest.records import RecordReader
from stockweave.sources.csv_files import Delivery
from stockweave.sources.tables import Namespace


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both weekly order feeds into one typed DataFrame of order lines."""
    return money_as_double(_create_reader(spark, data_dir).rows("stg_orders"))


def ingest_store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the store master into a typed DataFrame."""
    return _create_reader(spark, data_dir).rows("stg_store_master")


def ingest_sku_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product master into a typed DataFrame."""
    return money_as_double(_create_reader(spark, data_dir).rows("stg_sku_master"))


def ingest_inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the daily inventory snapshots into a typed DataFrame."""
    return _create_reader(spark, data_dir).rows("stg_inventory_snapshots")


def clean_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name of every header field and flag name collisions."""
    return extract_header_fields(_records(spark, data_dir))


def order_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the two weekly order feeds."""
    return detect_order_schema_drift(_records(spark, data_dir))


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid records with their error codes under ``target``, and return them."""
    quarantined = Namespace.create(spark, target).replace(
        "quarantine", _create_reader(spark, data_dir).faults()
    )
    return quarantined.select("record_id", "feed", "record_text", "problem", "refused")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Namespace(spark, data_dir).read("csv_records")


def _create_reader(spark: SparkSession, data_dir: str) -> RecordReader:
    return RecordReader(Delivery.from_records(_records(spark, data_dir)))
