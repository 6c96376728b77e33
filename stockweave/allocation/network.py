"""Supply network: the candidate warehouses and stock pools for each store-product pair."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from stockweave.allocation.demand import compute_pair_eligibility, get_planned_pairs
from stockweave.allocation.inputs import (
    PAIR_PARTITION_KEYS,
    EDGE_KEYS,
    PAIR_KEYS,
    PRODUCT_COLUMN,
    WAREHOUSE_PRODUCT_KEYS,
    PlanningInputs,
)
from stockweave.allocation.supply import get_buying_warehouses, build_stock_pools
from stockweave.functions.text import is_not_blank
from stockweave.operators.components import connected_components
from stockweave.operators.joins import lookup, with_merge_hint
from stockweave.operators.rows import union_all
from stockweave.sources.schemas import WAREHOUSE_SLOTS
from stockweave.sources.scratch import reliable_checkpoint

# Values of ``mh_source``, and the preference rank assigned to every fallback warehouse.
SELECTED = "final_sec_mh_selection"
FALLBACK = "store_master_live"
FALLBACK_RANK = 99

# Values of ``mh_type``.
BUYING, DEAD = "buying", "dead"

ELIGIBILITY_COLUMNS = [
    "base_validation_status",
    "eligible",
    "po_row_cnt",
    "has_open_po",
    "has_closed_po",
]


def get_selected_warehouses(selection: DataFrame) -> DataFrame:
    """Return one row per non-blank selection slot, ranked by slot position; duplicates are kept."""
    return _with_source(_unpivot_warehouse_slots(selection, PAIR_KEYS))


def get_store_warehouses(store_links: DataFrame) -> DataFrame:
    """Return the distinct warehouses linked to each store, regardless of product or slot."""
    return (
        _unpivot_warehouse_slots(store_links, ["store_id"])
        .select("store_id", "mh_id")
        .distinct()
    )


def get_fallback_warehouses(
    base: DataFrame, selection: DataFrame, store_links: DataFrame
) -> DataFrame:
    """Return the store's linked warehouses for each planned pair with no selected warehouse."""
    unselected_pairs = get_planned_pairs(base).join(
        get_selected_warehouses(selection).select(*PAIR_KEYS).distinct(),
        PAIR_KEYS,
        "left_anti",
    )
    fallbacks = lookup(
        unselected_pairs, get_store_warehouses(store_links), ["store_id"], "inner"
    )
    return _with_source(
        fallbacks.select(*PAIR_KEYS, "mh_id", lit(FALLBACK_RANK).alias("mh_pref_rank"))
    )


def get_candidate_warehouses(
    base: DataFrame, selection: DataFrame, store_links: DataFrame
) -> DataFrame:
    """Return the selected warehouses of all pairs, planned or not, plus fallbacks for planned pairs with none."""
    candidates = union_all(
        [
            get_selected_warehouses(selection),
            get_fallback_warehouses(base, selection, store_links),
        ]
    )
    return _with_source(_get_best_ranks(candidates))


def join_candidate_warehouses(
    pairs: DataFrame, selection: DataFrame, store_links: DataFrame
) -> DataFrame:
    """Left join pairs to their candidate warehouses; an unmatched pair keeps one row with null warehouse columns."""
    fallbacks = get_store_warehouses(store_links).toDF("linked_store", "linked_mh")
    fallback_condition = (
        (col("store_id") == col("linked_store"))
        & col("mh_id").isNull()
        & col(PRODUCT_COLUMN).isNotNull()
    )
    selected = _get_best_ranks(_unpivot_warehouse_slots(selection, PAIR_KEYS))
    joined = pairs.join(with_merge_hint(selected), PAIR_KEYS, "left").join(
        fallbacks, fallback_condition, "left"
    )
    rank = when(col("linked_mh").isNotNull(), FALLBACK_RANK).otherwise(
        col("mh_pref_rank")
    )
    return _with_source(
        joined.select(
            *pairs.columns,
            coalesce("mh_id", "linked_mh").alias("mh_id"),
            rank.alias("mh_pref_rank"),
        )
    )


def build_supply_edges(inputs: PlanningInputs, run_date: date) -> DataFrame:
    """Join every planned pair to its requirement, its candidate warehouses and their pools.

    Each input is reduced to one row per join key, so duplicates cannot cause join fan-out.
    The demand and supply sides are built separately and combined in a single join, which lets
    Spark split skewed partitions when most stores share the same pool.
    """
    requirements = inputs.requirement.select(*PAIR_KEYS, "requirement")
    pairs = compute_pair_eligibility(inputs.base, inputs.purchase_orders).join(
        with_merge_hint(requirements), PAIR_KEYS, "left"
    )
    buying_warehouses = get_buying_warehouses(inputs.purchase_orders).withColumn(
        "buys", lit(True)
    )
    warehouse_supply = build_stock_pools(inputs.stock_lots, run_date).join(
        buying_warehouses, WAREHOUSE_PRODUCT_KEYS, "full"
    )
    mh_type = when(col("buys"), BUYING).when(col("mh_id").isNotNull(), DEAD)
    return lookup(
        join_candidate_warehouses(pairs, inputs.selection, inputs.store_links),
        warehouse_supply,
        WAREHOUSE_PRODUCT_KEYS,
    ).select(
        *EDGE_KEYS,
        *ELIGIBILITY_COLUMNS,
        "mh_source",
        "mh_pref_rank",
        mh_type.alias("mh_type"),
        "mh_inventory_qty",
        "requirement",
    )


def find_planning_groups(
    base: DataFrame, selection: DataFrame, store_links: DataFrame
) -> DataFrame:
    """Find the connected components of stores linked by shared warehouses, per product.

    Each store is represented by its lowest warehouse ID, with links from that warehouse to its
    others. The graph therefore has only warehouse nodes, however many stores sell the product.
    """
    links = reliable_checkpoint(
        join_candidate_warehouses(get_planned_pairs(base), selection, store_links)
        .dropna(subset="mh_id")
        .select(
            *PAIR_KEYS,
            "mh_id",
            F.min("mh_id").over(Window.partitionBy(*PAIR_PARTITION_KEYS)).alias("node"),
        )
    )
    stores = links.filter(col("mh_id") == col("node"))
    node_keys = [PRODUCT_COLUMN, "node"]
    component_window = Window.partitionBy(PRODUCT_COLUMN, "component")
    components = (
        stores.groupBy(*node_keys)
        .agg(F.min("store_id").alias("first_store"), count("*").alias("n_represented"))
        .join(
            connected_components(links, graph=PRODUCT_COLUMN, ends=("node", "mh_id")),
            node_keys,
        )
        .select(
            *node_keys,
            F.min("first_store").over(component_window).alias("component_id"),
            F.sum("n_represented").over(component_window).alias("n_stores"),
            col("n_nodes").alias("n_warehouses"),
        )
    )
    return lookup(stores, components, node_keys).select(
        PRODUCT_COLUMN, "store_id", "component_id", "n_stores", "n_warehouses"
    )


def _unpivot_warehouse_slots(df: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot to one row per non-blank warehouse slot. IDs are not trimmed or case-normalized."""
    slots = df.select(*keys, posexplode(array(*WAREHOUSE_SLOTS)).alias("slot", "mh_id"))
    return slots.filter(is_not_blank("mh_id")).select(
        *keys, "mh_id", (col("slot") + 1).alias("mh_pref_rank")
    )


def _get_best_ranks(slots: DataFrame) -> DataFrame:
    return slots.groupBy(*PAIR_KEYS, "mh_id").agg(
        F.min("mh_pref_rank").alias("mh_pref_rank")
    )


def _with_source(candidates: DataFrame) -> DataFrame:
    rank = col("mh_pref_rank")
    return candidates.withColumn(
        "mh_source",
        when(rank == FALLBACK_RANK, FALLBACK).when(rank.isNotNull(), SELECTED),
    )
