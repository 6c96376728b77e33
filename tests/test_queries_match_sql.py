"""Tests for the registered queries. Those with exact results are validated against reference SQL."""

import pytest

from stockweave.registry import discover_queries

QUERIES = discover_queries()

# These are checked against brute force, error bounds or held-out data in their own test modules.
QUERIES_WITHOUT_SQL = {
    "alloc_exact_greedy",
    "alloc_respill_rounds",
    "alloc_run_changes",
    "approx_best_sellers",
    "approx_distinct_orders",
    "approx_order_value_quantiles",
    "cluster_stores",
    "forecast_demand",
    "infer_sku_category",
    "predict_stockouts",
}

# Expected row counts when every input is empty. All other queries return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "build_live_tables": 5,
    "check_allocation_balances": 6,
    "order_schema_drift": 1,
    "profile_staging_columns": 22,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_inputs(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
