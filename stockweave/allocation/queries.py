"""Queries that run allocation steps and reports directly on a directory of planning tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockweave.allocation import (
    demand,
    follow_up,
    network,
    outcomes,
    refinement,
    supply,
    transfers,
    two_pass,
)
from stockweave.allocation.inputs import EDGE_KEYS, PlanningInputs
from stockweave.defaults import NEXT_PLANNING_DATE, REPORT_DATE
from stockweave.functions.money import money_as_double
from stockweave.inventory import cover
from stockweave.models.star import StagedStar
from stockweave.sources.tables import Namespace

_LINK_TABLES = ("to_base_table", "final_sec_mh_selection", "store_master_live")


def alloc_inv_by_bucket(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return usable stock per warehouse, product and expiry bucket."""
    return supply.build_stock_pools(
        Namespace(spark, data_dir).read("expiry_raw_data_summary"), run_date
    )


def alloc_buying_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that each warehouse still buys."""
    return supply.get_buying_warehouses(
        Namespace(spark, data_dir).read("po_base_table")
    )


def alloc_to_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct store-product pairs to plan transfers for."""
    return demand.get_planned_pairs(Namespace(spark, data_dir).read("to_base_table"))


def alloc_po_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase order status of every pair with orders, planned or not."""
    return demand.summarize_po_status(Namespace(spark, data_dir).read("po_base_table"))


def alloc_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned pair's transfer eligibility; pairs with an open purchase order are ineligible."""
    tables = Namespace(spark, data_dir)
    return demand.compute_pair_eligibility(
        tables.read("to_base_table"), tables.read("po_base_table")
    )


def alloc_cand_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected warehouses for each pair, one row per non-blank slot."""
    return network.get_selected_warehouses(
        Namespace(spark, data_dir).read("final_sec_mh_selection")
    )


def alloc_store_master_mh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback warehouses linked to each store."""
    return network.get_store_warehouses(
        Namespace(spark, data_dir).read("store_master_live")
    )


def alloc_cand_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback warehouses for planned pairs with no selected warehouse."""
    return network.get_fallback_warehouses(
        *map(Namespace(spark, data_dir).read, _LINK_TABLES)
    )


def alloc_candidate_mh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate warehouses for each pair."""
    return network.get_candidate_warehouses(
        *map(Namespace(spark, data_dir).read, _LINK_TABLES)
    )


def supply_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of stores that must be planned together because they share supply of a product."""
    return network.find_planning_groups(
        *map(Namespace(spark, data_dir).read, _LINK_TABLES)
    )


def alloc_all_edges(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return all supply network edges before allocation."""
    return network.build_supply_edges(_read_inputs(spark, data_dir), run_date)


def alloc_input(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the servable edges of the supply network with their priority tiers."""
    edges = alloc_all_edges(spark, data_dir, run_date)
    return edges.filter(two_pass.is_servable()).select("*", two_pass.priority_tier())


def alloc_pass1_desired(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return each store's desired allocation from each pool, ignoring demand from other stores."""
    edges = alloc_all_edges(spark, data_dir, run_date).filter(two_pass.is_servable())
    # No second pass follows, so there is no benefit to keeping a product in one partition.
    return two_pass.compute_desired_allocation(edges, split=True).select(
        *EDGE_KEYS,
        "priority_tier",
        "mh_inventory_qty",
        "requirement",
        "store_supply_before",
        "store_supply_cumsum",
        "desired_alloc",
    )


def alloc_pass2_capped(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return each store's final allocation after capping competing requests at each pool's stock."""
    return two_pass.allocate_servable_edges(
        _read_inputs(spark, data_dir), run_date
    ).select(
        *EDGE_KEYS,
        "mh_inventory_qty",
        "desired_alloc",
        "mh_demand_before",
        "mh_remaining_before",
        "final_alloc",
    )


def alloc_respill_rounds(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the two-pass allocation with unmet demand filled iteratively from each store's other pools."""
    return refinement.allocate_iteratively(_read_inputs(spark, data_dir), run_date)


def alloc_exact_greedy(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the exact store-by-store greedy allocation that the two-pass algorithm approximates."""
    return refinement.allocate_exact_greedy(_read_inputs(spark, data_dir), run_date)


def alloc_fair_share(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the allocation with scarce stock shared pro rata instead of largest requirement first."""
    return refinement.allocate_fair_share(_read_inputs(spark, data_dir), run_date)


def transfer_pick_list(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the lots to pick each store's allocated units from."""
    inputs = _read_inputs(spark, data_dir)
    return transfers.build_pick_list(
        two_pass.allocate_servable_edges(inputs, run_date),
        inputs.stock_lots,
        run_date,
        inputs.has_hot_product,
    )


def transfers_in_case_packs(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the allocated transfers rounded to whole cases, without exceeding any pool's stock."""
    inputs = _read_inputs(spark, data_dir)
    case_sizes = Namespace(spark, data_dir).read("warehouse_case_sizes")
    return transfers.round_to_whole_cases(
        two_pass.allocate_servable_edges(inputs, run_date),
        case_sizes,
        inputs.has_hot_product,
    )


def alloc_run_changes(
    spark: SparkSession,
    data_dir: str,
    old_date: date = REPORT_DATE,
    new_date: date = NEXT_PLANNING_DATE,
) -> DataFrame:
    """Return the transfers that change between two run dates as stock approaches expiry."""
    inputs = _read_inputs(spark, data_dir)
    return transfers.diff_transfers(
        two_pass.allocate_servable_edges(inputs, old_date),
        two_pass.allocate_servable_edges(inputs, new_date),
    )


def alloc_reason_summary(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Summarize why stock was or was not allocated, per warehouse and priority tier."""
    return outcomes.summarize_by_reason(_run_allocation(spark, data_dir, run_date))


def store_fill_rate(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the share of each store's requirement that is filled."""
    return outcomes.compute_fill_rates(
        _run_allocation(spark, data_dir, run_date),
        StagedStar(spark, data_dir).dim_store,
    )


def warehouse_pool_usage(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the remaining stock in each pool after allocation."""
    pools = alloc_inv_by_bucket(spark, data_dir, run_date)
    return outcomes.compute_pool_usage(
        _run_allocation(spark, data_dir, run_date), pools
    )


def unmet_demand_causes(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the root cause for each pair with unmet demand."""
    inputs = _read_inputs(spark, data_dir)
    pools = supply.build_stock_pools(inputs.stock_lots, run_date)
    return outcomes.classify_shortages(
        two_pass.allocate(inputs, run_date), pools, inputs.has_hot_product
    )


def purchase_suggestions(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the quantity each warehouse should purchase to cover demand left unmet by the allocation."""
    return follow_up.compute_purchase_requirements(
        _run_allocation(spark, data_dir, run_date)
    )


def expiry_write_off_risk(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the expiring warehouse lots left unallocated, with their stock value."""
    inputs = _read_inputs(spark, data_dir)
    dim_sku = StagedStar(spark, data_dir).dim_sku
    lots = follow_up.find_unallocated_expiring_lots(
        two_pass.allocate_servable_edges(inputs, run_date),
        inputs.stock_lots,
        dim_sku,
        run_date,
    )
    return money_as_double(lots)


def cover_after_allocation(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the stores' days of cover before and after the allocated stock arrives."""
    star = StagedStar(spark, data_dir)
    cover_before = cover.compute_days_of_cover(star.lines, star.stock_counts, run_date)
    return cover.compute_cover_after_allocation(
        cover_before,
        two_pass.allocate_servable_edges(_read_inputs(spark, data_dir), run_date),
    )


def warehouse_expiry_ageing(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return usable stock and its value per warehouse and age band."""
    star = StagedStar(spark, data_dir)
    return money_as_double(
        supply.compute_stock_ageing(
            star.tables.read("expiry_raw_data_summary"), star.dim_sku, run_date
        )
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> PlanningInputs:
    return PlanningInputs.read(Namespace(spark, data_dir))


def _run_allocation(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    return two_pass.allocate(_read_inputs(spark, data_dir), run_date)
