"""Model definitions for the five live tables of the star schema, and views over them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockweave.defaults import RUN_TIME
from stockweave.functions.money import line_revenue
from stockweave.models.dimensions import (
    product_dimension,
    store_dimension,
    with_product,
    with_store,
)
from stockweave.models.facts import (
    STOCK_KEY,
    order_facts,
    stock_facts,
    build_stored_line_facts,
    with_line_columns,
)
from stockweave.sources.tables import Namespace


@dataclass(frozen=True)
class Model:
    """Definition of a live table: its source staging table, build function and key columns."""

    name: str
    source: str
    build: Callable[[DataFrame, datetime], DataFrame]
    key: tuple[str, ...] = ("id",)


# Listed in build order.
LIVE_MODELS = (
    Model(
        "closing_inv_snapshot", "stg_inventory_snapshots", stock_facts, key=STOCK_KEY
    ),
    Model("orders", "stg_orders", order_facts, key=("order_id",)),
    Model(
        "order_lines",
        "stg_orders",
        lambda df, run_time: build_stored_line_facts(df),
        key=("order_id", "sku_id"),
    ),
    Model("dim_sku", "stg_sku_master", product_dimension),
    Model("dim_store", "stg_store_master", store_dimension),
)


class StagedStar:
    """Lazy views of the star schema over a staging directory, for querying without materializing tables."""

    def __init__(
        self, spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
    ):
        self.tables = Namespace(spark, data_dir)
        self._run_time = run_time

    def model(self, name: str) -> DataFrame:
        """Build the DataFrame for the live table ``name`` from its staging source."""
        model = {model.name: model for model in LIVE_MODELS}[name]
        return model.build(self.tables.read(model.source), self._run_time)

    @property
    def lines(self) -> DataFrame:
        """Order lines, including the order and arrival timestamps from staging."""
        return with_line_columns(self.tables.read("stg_orders"))

    @property
    def stock_counts(self) -> DataFrame:
        """Raw staged stock counts; the stock reports handle their own deduplication."""
        return self.tables.read("stg_inventory_snapshots")

    @property
    def dim_store(self) -> DataFrame:
        """The store dimension."""
        return self.model("dim_store")

    @property
    def dim_sku(self) -> DataFrame:
        """The product dimension."""
        return self.model("dim_sku")


def denormalize_lines(
    lines: DataFrame, dim_store: DataFrame, dim_sku: DataFrame
) -> DataFrame:
    """Enrich each order line with store and product attributes."""
    enriched_lines = with_product(
        with_store(lines, dim_store, "city", "region"), dim_sku, "category", "mrp"
    )
    return enriched_lines.select(
        "order_id",
        "order_date_ist",
        "store_id",
        "city",
        "region",
        "sku_id",
        "category",
        "mrp",
        "quantity",
        line_revenue().alias("revenue"),
    )
