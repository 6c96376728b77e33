"""Tests for model quality on held-out data and for target leakage."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from stockweave.learning import queries
from stockweave.learning.categories import predict_categories
from stockweave.learning.demand import demand_forecast
from stockweave.learning.stockouts import stockout_risk
from stockweave.learning.store_groups import store_clusters
from stockweave.models.star import StagedStar
from stockweave.sql_specs import prepend_dependencies
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
    write_tables,
)

TARGET_DAY = date(2026, 4, 14)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    """Return the messy dataset or the medium sample, which has enough rows to measure model quality."""
    return get_sample_dir("sf0.01") if request.param == "sample" else messy_dir


@pytest.fixture
def has_signal(data_dir, messy_dir):
    """Return False for the messy tables: they are pure noise, so quality thresholds do not apply."""
    return data_dir != messy_dir


def run_reference_sql(data_dir, sql):
    return run_sql(
        data_dir, prepend_dependencies(f"-- uses: described_lines, known_stock\n{sql}")
    )[1]


def test_demand_forecast(spark, data_dir, has_signal, target):
    forecast = queries.forecast_demand(spark, data_dir, target.path)
    reference_sql = """
        SELECT store_id, sku_id,
               sum(if(sales_date BETWEEN '2026-04-07' AND '2026-04-13', quantity, 0)) / 7,
               sum(if(sales_date = '2026-04-14', quantity, 0))
        FROM staged_lines
        WHERE quantity > 0 AND store_id IS NOT NULL AND sku_id IS NOT NULL
        GROUP BY store_id, sku_id
        HAVING min(sales_date) < '2026-04-14'"""
    assert_same_rows(
        forecast.drop("forecast_units").collect(),
        run_reference_sql(data_dir, reference_sql),
    )

    predicted, baseline, actual = np.array(
        collect_sorted_rows(
            forecast, "forecast_units", "baseline_units", "actual_units"
        )
    ).T
    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    rmse = [
        np.sqrt(np.mean((estimate - actual) ** 2)) for estimate in (predicted, baseline)
    ]
    assert target.read("demand_forecast_quality").first() == pytest.approx(
        (len(actual), *rmse)
    )
    assert rmse[0] < rmse[1] or not has_signal


def test_stockout_risk(spark, data_dir, has_signal, target):
    risk = queries.predict_stockouts(spark, data_dir, target.path)
    reference_sql = """
        SELECT store_id, sku_id, earlier.closing_qty, (later.closing_qty <= 0)::INT
        FROM (FROM known_stock WHERE snapshot_date = '2026-04-13') earlier
        LEFT JOIN (FROM known_stock WHERE snapshot_date = '2026-04-14') later USING (store_id, sku_id)"""
    assert_same_rows(
        risk.drop("stockout_probability").collect(),
        run_reference_sql(data_dir, reference_sql),
    )

    predictions = collect_sorted_rows(risk, "actual_stockout", "stockout_probability")
    assert all(0 <= probability <= 1 for _, probability in predictions)
    negative_scores, positive_scores = (
        np.array([p for actual, p in predictions if actual == label])
        for label in (0, 1)
    )
    roc_auc = np.mean((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)
    assert target.read("stockout_risk_quality").first().roc_auc == pytest.approx(
        roc_auc, abs=0.005
    )
    assert roc_auc > 0.8 or not has_signal


def test_no_data_leakage_from_target_day_or_later(spark):
    star = StagedStar(spark, get_sample_dir("sf0.001"))
    earlier_lines = star.lines.filter(col("order_date_ist") < TARGET_DAY)
    earlier_counts = star.stock_counts.filter(col("snapshot_date") < TARGET_DAY)
    assert_same_rows(
        demand_forecast(earlier_lines, TARGET_DAY).drop("actual_units").collect(),
        demand_forecast(star.lines, TARGET_DAY).drop("actual_units").collect(),
    )
    assert_same_rows(
        stockout_risk(earlier_lines, earlier_counts, TARGET_DAY)
        .drop("actual_stockout")
        .collect(),
        stockout_risk(star.lines, star.stock_counts, TARGET_DAY)
        .drop("actual_stockout")
        .collect(),
    )


def test_category_predictions(spark, data_dir, has_signal, target):
    predictions = queries.infer_sku_category(spark, data_dir, target.path).collect()
    reference_sql = """
        SELECT sku_id, nullif(lower(trim(category, ' ')), '') AS known,
               if(known IS NULL, 'unlabelled', if(sku_id % 5 = 0, 'test', 'train'))
        FROM winning_products
        WHERE sku_id IS NOT NULL"""
    assert_same_rows(
        [row[:3] for row in predictions], run_reference_sql(data_dir, reference_sql)
    )

    train_categories = {
        row.known_category for row in predictions if row.data_split == "train"
    }
    assert {row.predicted_category for row in predictions} <= train_categories
    is_correct = [
        row.predicted_category == row.known_category
        for row in predictions
        if row.data_split == "test"
    ]
    assert target.read("sku_categories_quality").first() == pytest.approx(
        (len(is_correct), np.mean(is_correct))
    )
    assert np.mean(is_correct) > 0.75 or not has_signal


def test_category_model_ignores_case_and_excludes_holdout_from_training(spark):
    products = [
        (1, "Süße Milch", "Dairy"),
        (2, "chips", "Snacks"),
        (3, "nuts", "Snacks"),
        (5, "SÜSSE", "Held out"),
    ]
    products += [(6, "süße", None), (7, None, " ")]
    dim_sku = spark.createDataFrame(products, "id long, name string, category string")
    predicted = dict(
        collect_sorted_rows(predict_categories(dim_sku), "sku_id", "predicted_category")
    )
    assert [predicted[sku] for sku in (5, 6, 7)] == ["dairy", "dairy", "snacks"]


def test_store_clusters(spark, data_dir):
    reference_sql = """
        SELECT store_id, trim(category, ' ') AS tidy, sum(quantity)
        FROM described_lines
        WHERE quantity > 0 AND store_id IS NOT NULL AND tidy <> ''
        GROUP BY ALL"""
    units_by_store = defaultdict(dict)
    for store, category, units in run_reference_sql(data_dir, reference_sql):
        units_by_store[store][category] = units
    stores = queries.cluster_stores(spark, data_dir).collect()
    assert {row.store_id: row.total_units for row in stores} == {
        store: sum(u.values()) for store, u in units_by_store.items()
    }

    categories = {category for units in units_by_store.values() for category in units}
    shares = np.array(
        [
            [
                units_by_store[row.store_id].get(c, 0) / row.total_units
                for c in categories
            ]
            for row in stores
        ]
    )
    clusters = np.array([row.cluster_id for row in stores])
    assert set(clusters) == {0, 1, 2, 3}
    distances = np.array(
        [
            np.linalg.norm(shares - shares[clusters == n].mean(axis=0), axis=1)
            for n in range(4)
        ]
    )
    assert list(distances.argmin(axis=0)) == list(clusters)
    assert [row.distance for row in stores] == pytest.approx(distances.min(axis=0))
    assert np.sum(distances.min(axis=0) ** 2) < 0.7 * np.sum(
        (shares - shares.mean(axis=0)) ** 2
    )


def test_store_clustering_handles_high_cardinality_categories(spark):
    dim_sku = spark.range(40_000).selectExpr(
        "id", "concat('category ', id) AS category"
    )
    best_sellers = spark.range(40).selectExpr(
        "id AS store_id", "id % 4 AS sku_id", "1000L AS quantity"
    )
    long_tail = spark.range(4, 40_000).selectExpr("id % 40", "id", "1L")
    stores = store_clusters(best_sellers.union(long_tail), dim_sku).collect()
    assert (
        len({row.cluster_id for row in stores})
        == len({(row.store_id % 4, row.cluster_id) for row in stores})
        == 4
    )
    assert [row.distance for row in stores] == pytest.approx(
        [(0.9 * 1000) ** 0.5 / 2000] * 40, rel=0.01
    )


def test_oldest_history_affects_demand_and_stockout_predictions(spark):
    base_history = spark.range(270).selectExpr(
        "1L AS store_id",
        "id % 3 AS sku_id",
        "date'2026-04-14' - int(id div 3) AS day",
        "pmod(xxhash64(id), 5) AS amount",
    )
    predictions = []
    for history in (
        base_history,
        base_history.withColumn(
            "amount", expr("if(day < '2026-02-01' AND sku_id = 0, 9, amount)")
        ),
    ):
        lines = history.toDF("store_id", "sku_id", "order_date_ist", "quantity")
        stock_counts = history.toDF(
            "store_id", "sku_id", "snapshot_date", "closing_qty"
        )
        risk = stockout_risk(lines, stock_counts, TARGET_DAY)
        predictions.append(
            [
                collect_sorted_rows(demand_forecast(lines, TARGET_DAY))[0][2],
                collect_sorted_rows(risk)[0][3],
            ]
        )
    assert np.all(np.abs(np.diff(predictions, axis=0)) > 1e-4)


@pytest.mark.parametrize(
    "days", [["13"], ["11", "12", "13"]], ids=["one day", "equal days"]
)
@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_demand,
        queries.predict_stockouts,
        queries.infer_sku_category,
        queries.cluster_stores,
    ],
)
def test_models_handle_single_store_and_product(spark, tmp_path, query, days):
    input_dir = write_tables(
        tmp_path,
        stg_orders=[(1, f"2026-04-{day} 06:00", 1, 1, 2, "5.00") for day in days],
        stg_inventory_snapshots=[(f"2026-04-{day}", 1, 1, 4) for day in days],
        stg_sku_master=[(1, "Milk", "Dairy")],
    )
    (row,) = query(spark, input_dir).drop("actual_stockout").collect()
    assert None not in row
