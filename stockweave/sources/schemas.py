"""Schemas of the input tables and partition layout of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
UNITS = LongType()
MONEY = DecimalType(12, 2)
TEXT = StringType()
DAY = DateType()
UTC_TIME = TimestampNTZType()

# Columns that list a store's warehouses, highest priority first.
WAREHOUSE_SLOTS = (
    "to_primary_mh",
    "to_secondary_mh",
    "to_tertiary_mh",
    "to_quaternary_mh",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LINE_FIELDS = dict(
    order_id=ID,
    order_ts=UTC_TIME,
    store_id=ID,
    sku_id=ID,
    quantity=UNITS,
    price=MONEY,
    promo=TEXT,
)
_PRODUCT_FIELDS = dict(
    sku_id=ID, name=TEXT, category=TEXT, mrp=MONEY, pack_size=IntegerType()
)
_SLOT_FIELDS = dict.fromkeys(WAREHOUSE_SLOTS, TEXT)

ORDER_LINE = _build_schema(**_LINE_FIELDS)
PRODUCT = _build_schema(**_PRODUCT_FIELDS)
STORE = _build_schema(store_id=ID, name=TEXT, city=TEXT, region=TEXT, launched_on=DAY)
STOCK_COUNT = _build_schema(
    snapshot_date=DAY, store_id=ID, sku_id=ID, closing_qty=UNITS
)

INPUT_SCHEMAS = {
    "csv_records": _build_schema(
        record_id=ID, feed=TEXT, file_name=TEXT, header_line=TEXT, record_text=TEXT
    ),
    "stg_orders": _build_schema(**_LINE_FIELDS, loaded_at=UTC_TIME),
    "stg_store_master": STORE,
    "stg_sku_master": PRODUCT,
    "stg_inventory_snapshots": STOCK_COUNT,
    "sku_master_updates": _build_schema(
        update_id=ID, **_PRODUCT_FIELDS, exported_at=UTC_TIME
    ),
    "to_base_table": _build_schema(store_id=ID, product_variant_id=ID),
    "ds_requirement": _build_schema(
        store_id=ID, product_variant_id=ID, requirement=UNITS
    ),
    "po_base_table": _build_schema(
        store_id=ID,
        product_variant_id=ID,
        mh_id=TEXT,
        validation_status=TEXT,
        store_phase=TEXT,
    ),
    "expiry_raw_data_summary": _build_schema(
        store_id=TEXT,
        sku=ID,
        picking_date=DAY,
        available_qty=UNITS,
        inv_bucket=TEXT,
        store_type=TEXT,
    ),
    "final_sec_mh_selection": _build_schema(
        store_id=ID, product_variant_id=ID, **_SLOT_FIELDS
    ),
    "store_master_live": _build_schema(store_id=ID, **_SLOT_FIELDS),
    "warehouse_case_sizes": _build_schema(
        mh_id=TEXT, product_variant_id=ID, case_size=IntegerType()
    ),
}

# These tables are partitioned so that each partition can be read or overwritten independently.
PARTITION_COLUMNS = {
    "orders": ("order_date_ist",),
    "order_lines": ("order_date_ist",),
    "order_lines_star": ("order_date_ist",),
    "distinct_order_lines": ("order_date_ist",),
    "order_totals": ("order_period",),
    "closing_inv_snapshot": ("snapshot_date",),
    "rolling_days_of_cover": ("snapshot_date",),
    "daily_sales": ("sales_date",),
    "hourly_revenue": ("sales_date",),
    "counted_orders": ("sales_date",),
    "sale_moments": ("sales_date",),
    "sellout_alerts": ("sales_date",),
    "current_stock": ("store_group",),
    "transfer_orders": ("run_date", "warehouse"),
}

# These tables are written in arrival order or by date range, so their rows are already clustered by date.
TABLES_WRITTEN_WITHOUT_SHUFFLE = {"order_lines", "sale_moments", "closing_inv_snapshot"}
