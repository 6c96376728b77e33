"""Scalability tests for physical query plans and hot-key (data skew) handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from stockweave.allocation.inputs import PlanningInputs
from stockweave.allocation.two_pass import allocate
from stockweave.defaults import REPORT_DATE
from stockweave.ingest.records import RecordReader
from stockweave.operators.hot_keys import ROW_LIMIT_SETTING
from stockweave.operators.joins import lookup, prefilter
from stockweave.registry import discover_queries
from stockweave.sources.csv_files import Delivery
from stockweave.sources.tables import Namespace
from stockweave.sql_specs import load_sql
from tests.support import (
    HUGE_DATA_CONF,
    NO_BROADCAST_CONF,
    NO_COALESCE_CONF,
    assert_matches_sql,
    collect_sorted_rows,
    get_sample_dir,
    write_tables,
)

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, get_sample_dir("sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "alloc_rca",
        "alloc_fair_share",
        "basket_pairs",
        "discount_against_mrp",
        "merge_resent_orders",
        "sku_mrp_history",
        "store_to_store_transfers",
        "transfer_pick_list",
        "transfers_in_case_packs",
        "unmet_demand_causes",
    ],
)
def test_large_input_code_path_matches_sql(spark, messy_dir, configure, name):
    configure(HUGE_DATA_CONF)
    assert_matches_sql(QUERIES[name](spark, messy_dir), messy_dir, load_sql(name))


@pytest.mark.parametrize(
    ("name", "limit"),
    [
        ("alloc_respill_rounds", "0"),
        ("alloc_exact_greedy", "0"),
        ("alloc_exact_greedy", "1"),
    ],
)
def test_hot_key_splitting_does_not_change_iterative_allocation(
    spark, messy_dir, configure, name, limit
):
    unsplit_rows = collect_sorted_rows(QUERIES[name](spark, messy_dir))
    configure({**NO_COALESCE_CONF, ROW_LIMIT_SETTING: limit})
    assert collect_sorted_rows(QUERIES[name](spark, messy_dir)) == unsplit_rows


def test_skewed_stock_pool_is_spread_across_partitions(spark, tmp_path, configure):
    configure({**NO_COALESCE_CONF, ROW_LIMIT_SETTING: "1000"})
    stores = range(8000)
    input_dir = write_tables(
        tmp_path,
        to_base_table=[(store, 7) for store in stores],
        ds_requirement=[(store, 7, 2) for store in stores],
        store_master_live=[(store, "A") for store in stores],
        expiry_raw_data_summary=[("A", 7, None, 10_001, "good", "warehouse")],
    )
    allocation = allocate(PlanningInputs.read(Namespace(spark, input_dir)), REPORT_DATE)
    rows = collect_sorted_rows(
        allocation.select("store_id", "final_alloc", spark_partition_id())
    )
    assert [units for _, units, _ in rows] == [2] * 5000 + [1] + [0] * 2999
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values())
        < len(stores) / 3
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    size_settings = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    configure(
        {
            **NO_BROADCAST_CONF,
            **{f"spark.sql.adaptive.{name}": "10k" for name in size_settings},
        }
    )
    key = when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    skewed = spark.range(100_000).select(key, xxhash64("id").alias("payload"))

    result = (
        lookup(skewed, skewed.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    assert len(result.collect()) == 10_000
    assert "skew=true" in plan_of(result)


@pytest.mark.parametrize(
    ("limit", "most_kept"), [("1m", 1000), ("4k", 2000), ("-1", 20_000)]
)
def test_prefilter_retains_all_matches_and_bounds_false_positives(
    spark, configure, limit, most_kept
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    retained_ids = {
        row.id
        for row in prefilter(spark.range(20_000), spark.range(0, 20_000, 20)).collect()
    }
    assert retained_ids >= set(range(0, 20_000, 20)) and len(retained_ids) <= most_kept


def test_unskewed_allocation_windows_share_one_shuffle(spark, plan_of):
    plan = plan_of(
        allocate(
            PlanningInputs.read(Namespace(spark, get_sample_dir("sf0.001"))),
            REPORT_DATE,
        )
    )
    assert re.findall(r"- (Window|Exchange) \(", plan)[:4] == [
        "Window",
        "Window",
        "Window",
        "Exchange",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "alloc_reason_summary",
        "basket_pairs",
        "daily_sales_trend",
        "days_of_cover",
        "discount_against_mrp",
        "ingest_orders",
        "revenue_by_city_category",
        "transfer_pick_list",
    ],
)
def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(
    query_plan, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", query_plan(name)
    )


@pytest.mark.parametrize("name", ["top_skus_per_store", "orders_line_dedup"])
def test_window_group_limit_is_applied_before_shuffle(query_plan, name):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", query_plan(name))


def test_days_of_cover_pushes_down_date_filters_and_prunes_columns(query_plan):
    plan = query_plan("days_of_cover")
    assert (
        "GreaterThanOrEqual(order_ts,2026-04-06T18:30), LessThan(order_ts,2026-04-13T18:30)"
        in plan
    )
    assert "EqualTo(snapshot_date,2026-04-14)" in plan
    assert (
        "ReadSchema: struct<order_ts:timestamp_ntz,store_id:bigint,sku_id:bigint,quantity:bigint>"
        in plan
    )


@pytest.mark.parametrize("name", ["ingest_orders", "check_orphan_lines"])
def test_row_level_queries_do_not_shuffle_main_input(query_plan, name):
    plan_above_main_scan = query_plan(name).partition("Scan parquet")[0]
    assert "Exchange" not in plan_above_main_scan


def test_parser_codegen_stays_below_jit_method_size_limit(spark, configure, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})
    reader = RecordReader(
        Delivery.from_records(
            Namespace(spark, get_sample_dir("sf0.001")).read("csv_records")
        )
    )
    reader.parse("stg_orders").explain("codegen")
    reader.faults().explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
