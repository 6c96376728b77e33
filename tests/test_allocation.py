"""Test allocation against hand-computed cases and its iterative variants against brute-force references."""

from collections import Counter, defaultdict
from datetime import date
from itertools import count

import pytest

from stockweave.allocation import queries
from stockweave.allocation.inputs import PlanningInputs
from stockweave.allocation.two_pass import allocate
from stockweave.plans import queries as jobs
from stockweave.plans import replenishment
from stockweave.plans.replenishment import ALLOCATION_TABLE, AUDIT_TABLE, TRANSFER_TABLE
from stockweave.plans.steps import StepFailed
from stockweave.sources.tables import Namespace
from stockweave.sql_specs import load_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_tables

RUN_DATE = date(2026, 4, 14)
SOON, LATER = "2026-04-20", "2026-08-01"
MILK_SKU_ID = 7


def lot(warehouse, picking_date, units):
    return warehouse, MILK_SKU_ID, picking_date, units, "good", "warehouse"


def plan(input_dir, lots, needs, slots, **table_overrides):
    """Write the planning tables for one product. ``needs`` and ``slots`` are keyed by store ID."""
    tables = {
        "expiry_raw_data_summary": lots,
        "to_base_table": [(store, MILK_SKU_ID) for store in needs],
        "ds_requirement": [
            (store, MILK_SKU_ID, units) for store, units in needs.items()
        ],
        "final_sec_mh_selection": [
            (store, MILK_SKU_ID, *warehouses) for store, warehouses in slots.items()
        ],
    }
    return write_tables(input_dir, **{**tables, **table_overrides})


def run_allocation(spark, input_dir, run_date=RUN_DATE):
    return allocate(PlanningInputs.read(Namespace(spark, input_dir)), run_date)


def test_expiry_buckets_and_netting(spark, tmp_path):
    lots = [
        lot("A", "2026-05-14", 1),
        lot("A", "2026-01-01", 2),
        lot("A", "2026-05-15", 4),
        lot("A", None, 8),
    ]
    input_dir = plan(tmp_path, [*lots, lot("B", SOON, 5), lot("B", SOON, -5)], {}, {})
    assert collect_sorted_rows(queries.alloc_inv_by_bucket(spark, input_dir)) == [
        ("A", MILK_SKU_ID, "in_30", 3),
        ("A", MILK_SKU_ID, "post_30", 12),
    ]


def test_expiring_and_dead_stock_take_priority_over_warehouse_preference(
    spark, tmp_path
):
    lots = [
        lot(warehouse, day, 10)
        for warehouse in ("BUYS", "DEAD")
        for day in (SOON, LATER)
    ]
    input_dir = plan(
        tmp_path,
        lots,
        {1: 25},
        {1: ["BUYS", "DEAD"]},
        po_base_table=[(2, MILK_SKU_ID, "BUYS", "closed", "live")],
    )
    allocation_df = run_allocation(spark, input_dir)
    assert collect_sorted_rows(
        allocation_df,
        "priority_tier",
        "mh_id",
        "expiry_bucket",
        "final_alloc",
        "reason",
    ) == [
        (1, "DEAD", "in_30", 10, "ALLOCATED"),
        (2, "BUYS", "in_30", 10, "ALLOCATED"),
        (3, "DEAD", "post_30", 5, "ALLOCATED"),
        (4, "BUYS", "post_30", 0, "REQ_MET_BY_HIGHER_PRIORITY_MH"),
    ]


def test_largest_requirement_is_allocated_first(spark, tmp_path):
    input_dir = plan(
        tmp_path,
        [lot("A", SOON, 12)],
        {1: 6, 2: 10, 3: 6},
        dict.fromkeys([1, 2, 3], ["A"]),
    )
    assert collect_sorted_rows(
        run_allocation(spark, input_dir),
        "store_id",
        "final_alloc",
        "store_unmet",
        "reason",
    ) == [
        (1, 2, 4, "ALLOCATED_SUPPLY_CAPPED"),
        (2, 10, 0, "ALLOCATED"),
        (3, 0, 6, "SUPPLY_EXHAUSTED_BY_OTHER_STORES"),
    ]


def test_unallocated_pairs_are_retained_with_reason_code(spark, tmp_path):
    input_dir = plan(
        tmp_path,
        [lot("A", SOON, 9)],
        needs={None: 5, 1: 5, 2: 5, 3: 0, 4: 5},
        slots={None: ["A"], 1: ["A"], 2: [" A"], 3: ["", "  "]},
        po_base_table=[
            (1, MILK_SKU_ID, "A", "Open", "live"),
            (None, MILK_SKU_ID, "A", "open", "live"),
        ],
        store_master_live=[(3, "A", "A")],
    )
    assert collect_sorted_rows(
        run_allocation(spark, input_dir),
        "store_id",
        "base_validation_status",
        "mh_pref_rank",
        "reason",
    ) == [
        (None, "NO_PO_ROW", None, "NO_CANDIDATE_MH"),
        (1, "OPEN", 1, "SKIP_PO_OPEN"),
        (2, "NO_PO_ROW", 1, "NO_INVENTORY_IN_MH"),
        (3, "NO_PO_ROW", 99, "NO_REQUIREMENT"),
        (4, "NO_PO_ROW", None, "NO_CANDIDATE_MH"),
    ]


def test_null_store_requirements_are_ignored_even_when_duplicated(spark, tmp_path):
    requirements = [(None, MILK_SKU_ID, 4), (None, MILK_SKU_ID, 3), (1, MILK_SKU_ID, 5)]
    input_dir = plan(
        tmp_path,
        [lot("A", SOON, 9)],
        {None: 4, 1: 5},
        {None: ["A"], 1: ["A"]},
        ds_requirement=requirements,
    )
    allocation_df = run_allocation(spark, input_dir)
    assert collect_sorted_rows(
        allocation_df, "store_id", "requirement", "final_alloc"
    ) == [(None, None, 0), (1, 5, 5)]


@pytest.mark.parametrize("repeated_store", [1, 99], ids=["planned", "not planned"])
def test_duplicate_requirement_raises_and_preserves_previous_allocation(
    spark, tmp_path, target, repeated_store
):
    plan_args = ([lot("A", SOON, 9)], {1: 5}, {1: ["A"]})
    previous_rows = collect_sorted_rows(
        jobs.alloc_rca(spark, plan(tmp_path / "good", *plan_args), target.path)
    )
    duplicate_input_dir = plan(
        tmp_path / "bad",
        *plan_args,
        ds_requirement=[(repeated_store, MILK_SKU_ID, 0)] * 2,
    )

    with pytest.raises(
        ValueError, match=f"repeats store {repeated_store} and product 7"
    ):
        jobs.alloc_rca(spark, duplicate_input_dir, target.path)
    assert collect_sorted_rows(target.read(ALLOCATION_TABLE)) == previous_rows
    with pytest.raises(ValueError, match="repeats store"):
        queries.alloc_all_edges(spark, duplicate_input_dir).count()


def test_allocation_never_exceeds_pool_stock_or_requirement(spark, data_dir):
    edges = run_allocation(spark, data_dir).collect()
    allocated_by_pool = Counter()
    allocated_by_pair = Counter()
    for edge in edges:
        allocated_by_pool[
            edge.mh_id,
            edge.product_variant_id,
            edge.expiry_bucket,
            edge.mh_inventory_qty or 0,
        ] += edge.final_alloc
        allocated_by_pair[
            edge.store_id, edge.product_variant_id, max(edge.requirement or 0, 0)
        ] += edge.final_alloc
    assert all(
        0 <= units <= key[-1]
        for key, units in [*allocated_by_pool.items(), *allocated_by_pair.items()]
    )
    assert {key[:2] for key in allocated_by_pair} == set(
        run_sql(data_dir, "FROM to_base_table")[1]
    )
    assert len({edge.reason for edge in edges}) == 8


def query_servable_network(data_dir):
    """Return candidate pools, pool stock and requirements from the reference SQL.

    Store-product pairs are in allocation order, and each pair's pools are in priority order.
    """
    statement = f"""
        SELECT store_id, product_variant_id, mh_id, expiry_bucket, mh_inventory_qty, requirement
        FROM ({load_sql("alloc_pass1_desired")})
        ORDER BY requirement DESC, store_id, store_supply_before"""
    pools_by_pair = defaultdict(list)
    stock = {}
    demand = {}
    for store, product, warehouse, bucket, units, requirement in run_sql(
        data_dir, statement
    )[1]:
        pools_by_pair[store, product].append((product, warehouse, bucket))
        stock[product, warehouse, bucket], demand[store, product] = units, requirement
    return pools_by_pair, stock, demand


def test_exact_greedy_matches_sequential_reference(spark, data_dir, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "300"})
    pools_by_pair, stock, demand = query_servable_network(data_dir)
    two_pass_allocations = {
        row[:4]: row[-1] for row in run_sql(data_dir, load_sql("alloc_pass2_capped"))[1]
    }
    expected = []
    for pair, pools in pools_by_pair.items():
        for pool in pools:
            units = min(demand[pair], stock[pool])
            expected.append(
                (
                    pair[0],
                    *pool,
                    stock[pool],
                    units,
                    two_pass_allocations[(pair[0], *pool)],
                )
            )
            demand[pair] -= units
            stock[pool] -= units
    assert any(row[-2] != row[-1] for row in expected)
    assert_same_rows(queries.alloc_exact_greedy(spark, data_dir).collect(), expected)


def test_respill_matches_reference_iterated_to_convergence(spark, data_dir):
    pools_by_pair, stock, demand = query_servable_network(data_dir)
    allocations = {
        (pair, pool): {} for pair, pools in pools_by_pair.items() for pool in pools
    }
    for round_number in count(1):
        opening_stock = dict(stock)
        for pair, pools in pools_by_pair.items():
            unrequested_units = demand[pair]
            for pool in pools:
                requested_units = min(unrequested_units, opening_stock[pool])
                unrequested_units -= requested_units
                if units := min(requested_units, stock[pool]):
                    allocations[pair, pool][round_number] = units
                    stock[pool] -= units
                    demand[pair] -= units
        if stock == opening_stock:
            break
    expected = [
        (
            pair[0],
            *pool,
            units_by_round.get(1, 0),
            sum(units_by_round.values()),
            max(units_by_round, default=None),
        )
        for (pair, pool), units_by_round in allocations.items()
    ]
    assert round_number > 2
    assert_same_rows(queries.alloc_respill_rounds(spark, data_dir).collect(), expected)


def test_respill_continues_while_candidate_pools_remain(spark, tmp_path):
    # All stores request the same warehouse first, so each round fills only the highest-priority remaining store.
    stores = range(1, 9)
    warehouses = [f"W{n}" for n in range(1, 9)]
    store_master_rows = [
        (store, *warehouses[offset : offset + 4])
        for store in stores
        for offset in (0, 4)
    ]
    lots = [lot(warehouse, SOON, 3) for warehouse in warehouses]
    input_dir = plan(
        tmp_path,
        lots,
        dict.fromkeys(stores, 3),
        {},
        store_master_live=store_master_rows,
    )
    allocated_df = queries.alloc_respill_rounds(spark, input_dir).filter(
        "total_alloc > 0"
    )
    assert collect_sorted_rows(
        allocated_df, "store_id", "mh_id", "total_alloc", "last_round"
    ) == [(n, f"W{n}", 3, n) for n in stores]


def test_run_changes_match_diff_of_two_allocations(spark, data_dir):
    allocation_sql = f"SELECT store_id, product_variant_id, mh_id, final_alloc FROM ({load_sql('alloc_pass2_capped')})"
    old_units, new_units = Counter(), Counter()
    for units_by_route, run_date in (
        (old_units, "2026-04-14"),
        (new_units, "2026-04-21"),
    ):
        for *route, allocated_units in run_sql(
            data_dir, allocation_sql.replace("2026-04-14", run_date)
        )[1]:
            units_by_route[tuple(route)] += allocated_units
    change_types = {
        (True, True): "changed",
        (False, True): "added",
        (True, False): "removed",
    }
    expected = [
        (
            *route,
            old_units[route],
            new_units[route],
            change_types[old_units[route] > 0, new_units[route] > 0],
        )
        for route in {*old_units, *new_units}
        if old_units[route] != new_units[route]
    ]
    assert {row[-1] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(queries.alloc_run_changes(spark, data_dir).collect(), expected)


def test_run_changes_are_empty_for_equal_run_dates(spark, messy_dir):
    assert queries.alloc_run_changes(spark, messy_dir, RUN_DATE, RUN_DATE).isEmpty()


def test_long_chain_of_shared_warehouses_is_one_connected_component(spark, tmp_path):
    chain = {
        store: [f"W{store * 37 % 401}", f"W{(store + 1) * 37 % 401}"]
        for store in range(10, 400)
    }
    input_dir = plan(
        tmp_path, [], dict.fromkeys([1, *chain], 1), {1: ["APART"], **chain}
    )
    store_components_df = queries.supply_network_components(spark, input_dir)
    component_sizes_df = store_components_df.groupBy(
        "component_id", "n_stores", "n_warehouses"
    ).count()
    assert collect_sorted_rows(component_sizes_df) == [
        (1, 1, 1, 1),
        (10, 390, 391, 390),
    ]


def test_pick_list_uses_earliest_lots_first(spark, tmp_path):
    lots = [
        lot("A", "2026-07-01", 4),
        lot("A", "2026-07-02", -1),
        lot("A", "2026-07-03", 3),
        lot("A", None, 9),
    ]
    input_dir = plan(tmp_path, lots, {1: 5, 2: 4}, {1: ["A"], 2: ["A"]})
    assert collect_sorted_rows(
        queries.transfer_pick_list(spark, input_dir),
        "store_id",
        "picking_date",
        "pick_qty",
    ) == [
        (1, date(2026, 7, 1), 4),
        (1, date(2026, 7, 3), 1),
        (2, None, 2),
        (2, date(2026, 7, 3), 2),
    ]


def test_transfers_are_partitioned_by_warehouse_and_rerun_overwrites_only_its_date(
    spark, tmp_path, target
):
    warehouses = ["007", "7", " mh/1 ", "MH=1%" + "é" * 300]
    lots = [lot(warehouse, SOON, 1) for warehouse in warehouses]
    jobs.transfer_orders(
        spark,
        plan(tmp_path / "first", lots, {1: 4}, {1: warehouses}),
        target.path,
        date(2026, 4, 13),
    )
    for requirement in (3, 1):
        jobs.transfer_orders(
            spark,
            plan(
                tmp_path / f"need{requirement}", lots, {1: requirement}, {1: warehouses}
            ),
            target.path,
        )

    table = target.table(TRANSFER_TABLE)
    assert collect_sorted_rows(
        table.read().groupBy("run_date").sum("transfer_qty")
    ) == [(date(2026, 4, 13), 4), (RUN_DATE, 1)]
    (first_run_dir,) = table.folders([date(2026, 4, 13)])
    partition_warehouses = [
        spark.read.parquet(str(partition_dir)).first().mh_id
        for partition_dir in (tmp_path / first_run_dir).iterdir()
    ]
    assert sorted(partition_warehouses) == sorted(warehouses)


@pytest.mark.parametrize(
    "scale", [1, 10**12], ids=["small", "beyond 64 bits when multiplied"]
)
def test_fair_share_prorates_shortage_and_exhausts_pool(spark, tmp_path, scale):
    requirements = {1: 10 * scale, 2: 6 * scale, 3: 4 * scale}
    input_dir = plan(
        tmp_path,
        [lot("A", SOON, 10 * scale + 1)],
        requirements,
        dict.fromkeys(requirements, ["A"]),
    )
    assert collect_sorted_rows(
        queries.alloc_fair_share(spark, input_dir),
        "store_id",
        "fair_alloc",
        "two_pass_alloc",
    ) == [
        (1, 5 * scale + 1, 10 * scale),
        (2, 3 * scale, 1),
        (3, 2 * scale, 0),
    ]


def test_alternative_strategies_allocate_to_store_left_unfilled_by_two_pass(
    spark, tmp_path
):
    lots = [lot("A", SOON, 10), lot("B", LATER, 20)]
    purchase_orders = [(9, MILK_SKU_ID, "B", "closed", "live")]
    input_dir = plan(
        tmp_path,
        lots,
        {1: 12, 2: 6},
        dict.fromkeys([1, 2], ["A", "B"]),
        po_base_table=purchase_orders,
    )

    def sum_by_store(query, quantity_column):
        return dict(
            collect_sorted_rows(
                query(spark, input_dir).groupBy("store_id").sum(quantity_column)
            )
        )

    assert collect_sorted_rows(
        queries.unmet_demand_causes(spark, input_dir), "store_id", "cause"
    ) == [(2, "not_respilled")]
    assert sum_by_store(queries.alloc_pass2_capped, "final_alloc") == {1: 12, 2: 0}
    assert sum_by_store(queries.alloc_respill_rounds, "total_alloc") == {1: 12, 2: 6}
    assert sum_by_store(queries.alloc_exact_greedy, "greedy_alloc") == {1: 12, 2: 6}
    assert sum_by_store(queries.alloc_fair_share, "fair_alloc") == {1: 9, 2: 3}


def test_shortfall_is_assigned_to_actively_purchasing_warehouse(spark, tmp_path):
    lots = [lot("DEAD", SOON, 10), lot("BUYS", LATER, 3)]
    purchase_orders = [(9, MILK_SKU_ID, "BUYS", "closed", "live")]
    input_dir = plan(
        tmp_path,
        lots,
        {1: 10, 2: 8},
        dict.fromkeys([1, 2], ["DEAD", "BUYS"]),
        po_base_table=purchase_orders,
    )
    assert collect_sorted_rows(queries.purchase_suggestions(spark, input_dir)) == [
        ("BUYS", MILK_SKU_ID, "buying", 1, 8, 3, 5)
    ]


def test_write_off_risk_lots_sum_to_unallocated_pool_stock(spark, tmp_path):
    lots = [
        lot("A", f"2026-04-{day}", units)
        for day, units in {10: 2, 15: 4, 16: -1, 20: 5}.items()
    ]
    input_dir = plan(
        tmp_path,
        [*lots, lot("A", LATER, 9)],
        {1: 3},
        {1: ["A"]},
        stg_sku_master=[(MILK_SKU_ID, "", "", "2.50")],
    )
    at_risk_df = queries.expiry_write_off_risk(spark, input_dir)
    assert collect_sorted_rows(at_risk_df, "days_left", "units", "stock_value") == [
        (1, 3, 7.5),
        (6, 4, 10.0),
    ]


def test_failed_allocation_audit_blocks_transfers(spark, tmp_path, target, monkeypatch):
    input_dir = plan(
        tmp_path,
        [lot("A", SOON, 5)],
        {1: 5, 2: 5, 3: 5},
        {},
        po_base_table=[(2, MILK_SKU_ID, "A", "open")],
    )
    invalid_allocations = [
        (store, MILK_SKU_ID, "A", "in_30", units)
        for store, units in [(1, 4), (1, 4), (2, 1), (9, -1)]
    ]
    schema = "store_id long, product_variant_id long, mh_id string, expiry_bucket string, final_alloc long"
    monkeypatch.setattr(
        replenishment,
        "allocate",
        lambda inputs, run_date: spark.createDataFrame(invalid_allocations, schema),
    )

    with pytest.raises(StepFailed, match=AUDIT_TABLE):
        replenishment.replenish(
            PlanningInputs.read(Namespace(spark, input_dir)), target, RUN_DATE
        )
    assert not target.table(TRANSFER_TABLE).exists()
    assert dict(
        collect_sorted_rows(target.read(AUDIT_TABLE), "rule", "n_violations")
    ) == {
        "one_row_per_edge": 1,
        "no_negative_grant": 1,
        "within_pool_stock": 1,
        "within_requirement": 1,
        "nothing_while_order_open": 1,
        "exactly_the_planned_pairs": 2,
    }
