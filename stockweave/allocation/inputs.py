"""The six allocation input tables and their join keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, struct

from stockweave.operators.hot_keys import get_row_limit
from stockweave.operators.rows import union_all
from stockweave.sources.schemas import WAREHOUSE_SLOTS
from stockweave.sources.tables import Namespace

PRODUCT_COLUMN = "product_variant_id"
PAIR_KEYS = ["store_id", PRODUCT_COLUMN]
WAREHOUSE_PRODUCT_KEYS = ["mh_id", PRODUCT_COLUMN]
POOL_KEYS = [*WAREHOUSE_PRODUCT_KEYS, "expiry_bucket"]
EDGE_KEYS = [*PAIR_KEYS, "mh_id", "expiry_bucket"]

# Window partition keys. The product comes first so each sort leaves the rows nearly sorted for the next.
PAIR_PARTITION_KEYS = [PRODUCT_COLUMN, "store_id"]
POOL_PARTITION_KEYS = [PRODUCT_COLUMN, "mh_id", "expiry_bucket"]

# Assumes every warehouse slot is filled and each warehouse has stock in both expiry buckets.
EDGES_PER_PAIR = 2 * len(WAREHOUSE_SLOTS)


@dataclass(frozen=True)
class PlanningInputs:
    """Input tables for an allocation run.

    Attributes:
        base: store-product pairs to plan transfers for.
        purchase_orders: orders that determine transfer eligibility and which products warehouses still buy.
        selection: warehouses selected for each pair, in four slots ordered by preference.
        store_links: each store's four fallback warehouse slots, for products without a selection.
        stock_lots: lots in warehouses and stores; ``store_id`` is the site that holds the lot.
        requirement: units to transfer, at most one row per pair.
    """

    base: DataFrame
    purchase_orders: DataFrame
    selection: DataFrame
    store_links: DataFrame
    stock_lots: DataFrame
    requirement: DataFrame

    def __post_init__(self) -> None:
        """Reject duplicate pairs in the requirement table, since they would be allocated stock twice.

        Rows with a null store or product are ignored because they never match a pair.
        """
        if duplicate := self._findings.repeated:
            raise ValueError(
                f"the requirement table repeats store {duplicate.store_id} and product {duplicate[PRODUCT_COLUMN]}"
            )

    @property
    def has_hot_product(self) -> bool:
        """Whether any product is a hot key, with so many stores that its edges must be split across tasks."""
        return (self._findings.n_stores or 0) * EDGES_PER_PAIR > get_row_limit(
            self.base.sparkSession
        )

    @cached_property
    def _findings(self) -> Row:
        """A duplicate requirement pair (``repeated``), if any, and the approximate maximum store count per product."""
        pair_counts = (
            self.requirement.dropna(subset=PAIR_KEYS).groupBy(*PAIR_KEYS).count()
        )
        duplicates = pair_counts.filter(col("count") > 1).select(
            struct(*PAIR_KEYS).alias("repeated")
        )
        store_counts = self.base.groupBy(PRODUCT_COLUMN).agg(
            approx_count_distinct("store_id", rsd=0.2).alias("n_stores")
        )
        return (
            union_all([duplicates, store_counts])
            .agg(*[F.max(c).alias(c) for c in ("repeated", "n_stores")])
            .first()
        )

    @classmethod
    def read(
        cls, tables: Namespace, requirement: DataFrame | None = None
    ) -> PlanningInputs:
        """Read the inputs from their standard tables; ``requirement``, if given, overrides the stored table."""
        return cls(
            base=tables.read("to_base_table"),
            purchase_orders=tables.read("po_base_table"),
            selection=tables.read("final_sec_mh_selection"),
            store_links=tables.read("store_master_live"),
            stock_lots=tables.read("expiry_raw_data_summary"),
            requirement=(
                tables.read("ds_requirement") if requirement is None else requirement
            ),
        )
