"""Test that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, rand

from stockweave.sales import queries
from stockweave.sales.estimates import estimate_daily_best_sellers
from stockweave.sql_specs import prepend_dependencies
from tests.support import run_sql, get_sample_dir


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    """Return the large sample or the messy dataset. The small samples are not used because sketches are exact on them."""
    return get_sample_dir("sf0.1") if request.param == "sample" else messy_dir


def run_reference_sql(data_dir, statement):
    return run_sql(
        data_dir, prepend_dependencies(f"-- uses: described_lines\n{statement}")
    )[1]


def assert_best_sellers(estimates_df, exact_rows):
    estimates = {
        (row.sales_date, row.sku_id, row.day_lines): row.approx_lines
        for row in estimates_df.collect()
    }
    exact_counts = {(day, sku, day_lines): n for day, sku, day_lines, n in exact_rows}
    assert {
        key for key, n in exact_counts.items() if n >= 0.005 * key[2]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.003 * key[2]
        assert abs(estimate - exact_counts[key]) <= 0.001 * key[2]


def test_approx_distinct_orders_within_relative_error(spark, data_dir):
    statement = """
        SELECT ['day_category', 'day', 'category', 'total'][1 + grouping(sales_date, category)],
               sales_date, category, count(*), count(DISTINCT order_id)
        FROM described_lines
        WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
        GROUP BY CUBE (sales_date, category)"""
    exact_counts = {row[:4]: row[4] for row in run_reference_sql(data_dir, statement)}
    estimates = {
        row[:4]: row[4]
        for row in queries.approx_distinct_orders(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_approx_order_value_quantiles_within_rank_error(spark, data_dir):
    statement = """
        SELECT store_id, list(value ORDER BY value)
        FROM (SELECT store_id, order_id, sum(amount) AS value FROM staged_lines GROUP BY ALL)
        WHERE order_id IS NOT NULL AND value IS NOT NULL
        GROUP BY store_id"""
    values_by_store = {
        store: [float(value) for value in values]
        for store, values in run_reference_sql(data_dir, statement)
    }
    quantile_rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row.store_id: row.n_orders for row in quantile_rows} == {
        store: len(values) for store, values in values_by_store.items()
    }
    for row in quantile_rows:
        values = values_by_store[row.store_id]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values)


def test_approx_best_sellers_within_error_bounds(spark, data_dir):
    statement = """
        SELECT sales_date, sku_id, sum(count(*)) OVER (PARTITION BY sales_date), count(*)
        FROM staged_lines
        WHERE quantity > 0 AND sku_id IS NOT NULL AND order_ts IS NOT NULL
        GROUP BY sales_date, sku_id"""
    assert_best_sellers(
        queries.approx_best_sellers(spark, data_dir),
        run_reference_sql(data_dir, statement),
    )


def test_approx_best_sellers_when_cardinality_far_exceeds_sketch_size(spark):
    n_lines = 600_000
    lines_df = spark.range(n_lines).select(
        floor(F.pow(lit(1e7), rand(seed=1))).alias("sku_id"),
        lit(1).alias("quantity"),
        lit("2026-04-01").cast("date").alias("order_date_ist"),
    )
    exact_rows = (
        lines_df.groupBy("order_date_ist", "sku_id", lit(n_lines).alias("day_lines"))
        .count()
        .collect()
    )
    assert len(exact_rows) > 100_000
    assert_best_sellers(estimate_daily_best_sellers(lines_df), exact_rows)
