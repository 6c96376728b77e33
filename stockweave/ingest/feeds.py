"""Definitions of the five CSV feeds and the four staging tables they populate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructType

from stockweave.sources import schemas

WEEK1_ORDERS = "orders_week1"
WEEK2_ORDERS = "orders_week2"


@dataclass(frozen=True)
class StagingTable:
    """The source feeds and schema of a staging table."""

    feeds: tuple[str, ...]
    schema: StructType


STAGING_TABLES = {
    "stg_orders": StagingTable((WEEK1_ORDERS, WEEK2_ORDERS), schemas.ORDER_LINE),
    "stg_store_master": StagingTable(("store_master",), schemas.STORE),
    "stg_sku_master": StagingTable(("sku_master",), schemas.PRODUCT),
    "stg_inventory_snapshots": StagingTable(
        ("inventory_snapshots",), schemas.STOCK_COUNT
    ),
}

FEEDS = tuple(feed for table in STAGING_TABLES.values() for feed in table.feeds)

# A column name has the same meaning and data type in every feed.
KNOWN_COLUMNS = StructType(
    list(
        {c.name: c for table in STAGING_TABLES.values() for c in table.schema}.values()
    )
)
TYPED_COLUMNS = StructType(
    [column for column in KNOWN_COLUMNS if not isinstance(column.dataType, StringType)]
)
