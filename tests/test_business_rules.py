"""Test the models and reports against hand-computed boundary cases."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from stockweave.inventory.cover import (
    compute_daily_cover,
    compute_days_of_cover,
    compute_replenishment_requirement,
)
from stockweave.inventory.rebalancing import plan_intra_city_transfers
from stockweave.inventory.signals import compute_reorder_points, detect_phantom_stock
from stockweave.models.dimensions import product_dimension
from stockweave.models.facts import (
    ORDER_PRODUCT_KEY,
    build_line_facts,
    order_facts,
    stock_facts,
    with_line_columns,
)
from stockweave.quality.completeness import summarize_late_arrivals
from stockweave.quality.keys import find_key_violations
from stockweave.quality.prices import find_price_outliers
from stockweave.sales.products import abc_classes, best_sellers_per_store
from stockweave.sales.trends import daily_trend, hourly_workload, weekly_revenue_bridge
from tests.support import frame, collect_sorted_rows

RUN_TIME = datetime(2026, 4, 15)
REPORT_DATE = date(2026, 4, 14)


def line(
    order_id=1,
    at="2026-04-10 06:00",
    store=1,
    sku=1,
    quantity=1,
    price="1.00",
    loaded="2026-04-20",
):
    return order_id, at, store, sku, quantity, price, None, loaded


def staged(spark, *lines):
    return frame(spark, "stg_orders", list(lines))


def counts(spark, *rows):
    return frame(
        spark,
        "stg_inventory_snapshots",
        [("2026-04-14", 1, sku, units) for sku, units in rows],
    )


def test_ist_date_rolls_over_at_1830_utc(spark):
    lines_df = build_line_facts(
        staged(
            spark,
            line(1, "2026-04-13 18:29:59"),
            line(2, "2026-04-13 18:30"),
            line(None, None),
        )
    )
    assert collect_sorted_rows(lines_df, "id", "order_date_ist") == [
        (None, None),
        ("1__1", date(2026, 4, 13)),
        ("2__1", REPORT_DATE),
    ]


def test_dimension_deduplication_takes_all_columns_from_one_master_row(spark):
    sku_master_df = frame(
        spark,
        "stg_sku_master",
        [(1, None, "A", "1"), (1, "tea", "B", "2"), (1, "Tea", None, "3")],
    )
    new_york_run_time = datetime(2026, 4, 14, 20, tzinfo=timezone(timedelta(hours=-4)))
    assert collect_sorted_rows(product_dimension(sku_master_df, new_york_run_time)) == [
        (1, "Tea", None, 3, None, datetime(2026, 4, 15, 5, 30))
    ]


def test_stock_deduplication_keeps_lowest_quantity_with_nulls_last(spark):
    stock_df = stock_facts(
        counts(spark, (1, 5), (1, None), (1, -2), (2, None)), RUN_TIME
    )
    assert collect_sorted_rows(stock_df, "id", "closing_qty") == [
        ("2026-04-14__1__1", -2),
        ("2026-04-14__1__2", None),
    ]


def test_order_facts_drop_older_sales_unless_deduplication_key_is_overridden(spark):
    lines_df = staged(
        spark,
        line(1, "2026-04-01"),
        line(1, "2026-04-01"),
        line(2, None),
        line(3, "2026-04-09"),
    )
    assert collect_sorted_rows(order_facts(lines_df, RUN_TIME), "order_id") == [(2,)]
    all_orders_df = order_facts(lines_df, RUN_TIME, ORDER_PRODUCT_KEY)
    assert collect_sorted_rows(all_orders_df, "order_id", "sku_count") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_duplicate_order_lines_are_retained_and_reported(spark):
    lines_df = build_line_facts(
        staged(spark, line(), line(), line(sku=2), line(sku=None))
    )
    assert collect_sorted_rows(find_key_violations(lines_df, "id")) == [
        (None, 1, "null_key"),
        ("1__1", 2, "repeated_key"),
    ]


def test_drop_flag_requires_over_20_percent_decline_from_positive_revenue(spark):
    revenue_by_day = {
        "01": "100.20",
        "02": "80.16",
        "05": "64.12",
        "06": "0",
        "07": "-5",
        "08": "50",
        "09": None,
        "10": "1",
    }
    lines = [
        line(at=f"2026-04-{day}", price=price) for day, price in revenue_by_day.items()
    ] + [line(at=None, price="0.5")]
    trend = daily_trend(build_line_facts(staged(spark, *lines))).collect()
    assert [row.is_20_pct_drop_flag for row in trend] == [0, 0, 1, 1, 0, 0, 0, 0, 1]
    assert trend[2].prev_day_revenue == Decimal("80.16")
    assert trend[-1].sales_date is None


def test_best_sellers_use_dense_rank_and_include_ties(spark):
    lines = [
        line(sku=sku, quantity=units) for sku, units in enumerate([9, 9, 5, 2, 2, 1])
    ]
    best_sellers = best_sellers_per_store(
        build_line_facts(staged(spark, line(store=None), *lines))
    ).collect()
    assert [(row.store_id, row.sales_rank) for row in best_sellers] == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 3),
        (None, 1),
    ]


def test_product_starting_at_abc_threshold_is_in_next_class(spark):
    lines_df = build_line_facts(
        staged(
            spark,
            *[
                line(sku=sku, price=price)
                for sku, price in enumerate(["80", "15", "5", "0"])
            ],
        )
    )
    assert collect_sorted_rows(abc_classes(lines_df), "revenue_rank", "abc_class") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]


def test_days_of_cover_uses_seven_local_days_before_report_date(spark):
    units_by_timestamp = {
        "2026-04-06 18:29:59": 100,
        "2026-04-06 18:30": 5,
        "2026-04-13 18:29:59": 9,
        "2026-04-13 18:30": 100,
    }
    orders_df = staged(
        spark,
        *[
            line(at=order_ts, quantity=units)
            for order_ts, units in units_by_timestamp.items()
        ],
        line(sku=3, quantity=7),
    )
    stock_df = counts(spark, (1, 10), (2, 10), (3, None))
    expected = [
        (1, 1, 10, 2.0, 5.0),
        (1, 2, 10, 0.0, 9999.0),
        (1, 3, None, 1.0, 9999.0),
    ]
    assert (
        collect_sorted_rows(
            compute_days_of_cover(build_line_facts(orders_df), stock_df, REPORT_DATE)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            compute_days_of_cover(with_line_columns(orders_df), stock_df, REPORT_DATE)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            compute_daily_cover(build_line_facts(orders_df), stock_df).drop(
                "snapshot_date"
            )
        )
        == expected
    )


def test_requirements_round_up_and_are_never_negative(spark):
    lines_df = build_line_facts(
        staged(
            spark,
            *[line(sku=sku, quantity=units) for sku, units in enumerate([8, 7, -9, 7])],
        )
    )
    requirements_df = compute_replenishment_requirement(
        lines_df,
        counts(spark, (0, 1), (1, -4), (2, 0), (3, 50)),
        REPORT_DATE,
        target_days=3,
    )
    assert collect_sorted_rows(
        requirements_df, "product_variant_id", "requirement"
    ) == [(0, 3), (1, 3), (2, 0), (3, 0)]


def test_arrival_delays_round_down_and_ignore_dst(spark):
    load_timestamps = [
        "2026-03-08 01:29:59.5",
        "2026-03-08 02:30:00.9",
        "2026-03-08 03:30",
    ]
    lines_df = staged(
        spark,
        *[
            line(store=store, at="2026-03-08 01:30", loaded=loaded_at)
            for store, loaded_at in enumerate(load_timestamps)
        ],
    )
    late_arrivals_df = summarize_late_arrivals(
        with_line_columns(lines_df), allowed_seconds=3600
    )
    assert collect_sorted_rows(late_arrivals_df, "max_delay_seconds", "late_lines") == [
        (-1, 0),
        (3600, 0),
        (7200, 1),
    ]


def test_intra_city_transfers_use_largest_surplus_first(spark):
    city_by_store = {1: "Pune", 2: " PUNE", 3: "pune", 4: "Agra"}
    stores_df = spark.createDataFrame(
        list(city_by_store.items()), "id long, city string"
    )
    lines_df = build_line_facts(
        staged(spark, line(store=1, quantity=21), line(store=2, quantity=7))
    )
    on_hand = {1: -5, 2: 20, 3: 4, 4: 99}
    stock_df = frame(
        spark,
        "stg_inventory_snapshots",
        [(REPORT_DATE, store, 1, units) for store, units in on_hand.items()],
    )
    transfers_df = plan_intra_city_transfers(
        lines_df, stock_df, stores_df, REPORT_DATE, need_days=3, keep_days=14
    )
    assert collect_sorted_rows(transfers_df) == [
        ("pune", 1, 2, 1, 6),
        ("pune", 1, 3, 1, 3),
    ]


def test_stockout_days_do_not_lower_demand_or_flag_phantom_stock(spark):
    days = [date(2026, 4, n) for n in range(1, 15)]
    sales = [
        line(at=str(day), sku=sku, quantity=2) for day in days[:8] for sku in (1, 2)
    ]
    snapshots = [
        (day, 1, sku, 0 if sku == 2 and day in days[8:13] else 3)
        for day in days
        for sku in (1, 2)
    ]
    lines_df = build_line_facts(staged(spark, *sales))
    stock_df = frame(spark, "stg_inventory_snapshots", snapshots)

    reorder_points_df = compute_reorder_points(
        lines_df, stock_df, days[12], lead_days=2, service_level=0.95
    ).filter("sku_id = 2")
    assert collect_sorted_rows(
        reorder_points_df, "in_days", "safety_stock", "reorder_point", "reorder_now"
    ) == [(8, 0, 4, 1)]
    phantom_stock_df = detect_phantom_stock(
        lines_df, stock_df, REPORT_DATE, max_chance=0.01
    )
    assert collect_sorted_rows(phantom_stock_df, "sku_id", "silent_days", "chance") == [
        (1, 6, pytest.approx(0.1**6))
    ]


def test_price_outliers_include_decimal_point_errors_but_not_discounts(spark):
    lines_df = staged(
        spark,
        *[line(price=price, quantity=2) for price in ("30", "30", "10", "3", "300")],
    )
    assert collect_sorted_rows(
        find_price_outliers(build_line_facts(lines_df), factor=3),
        "unit_price",
        "revenue_gap",
    ) == [(3, 54), (300, -540)]


def test_volume_price_and_assortment_effects_sum_to_revenue_change(spark):
    sales = [
        line(at="2026-04-07", quantity=10, price="5"),
        line(quantity=14, price="4"),
        line(sku=2, price="9"),
    ]
    dim_sku_df = spark.createDataFrame(
        [(1, "Dairy"), (2, "DAIRY")], "id long, category string"
    )
    bridge_df = weekly_revenue_bridge(
        build_line_facts(staged(spark, *sales)), dim_sku_df, date(2026, 4, 1)
    )
    assert collect_sorted_rows(bridge_df) == [("dairy", 50, 65, 20, -14, 9)]


def test_order_is_counted_in_local_hour_of_first_line(spark):
    order_times = [(1, "01 03:29"), (1, "01 03:31"), (2, "01 02:30"), (3, "02 03:30")]
    lines_df = with_line_columns(
        staged(
            spark,
            *[
                line(order_id, f"2026-04-{day_time}")
                for order_id, day_time in order_times
            ],
        )
    )
    assert collect_sorted_rows(
        hourly_workload(lines_df), "hour_of_day", "avg_orders", "peak_orders"
    ) == [(8, 1.0, 2), (9, 0.5, 1)]


def test_phantom_stock_and_reorder_points_use_full_sales_history(spark):
    gap_lengths = (5, 28, 40)
    days = [REPORT_DATE - timedelta(days=days_ago) for days_ago in range(90)]
    sales = [
        (1, f"{day} 06:00", 1, gap_days, 1)
        for gap_days in gap_lengths
        for day in days[gap_days:]
    ]
    stock_df = frame(
        spark,
        "stg_inventory_snapshots",
        [(day, 1, gap_days, 9) for gap_days in gap_lengths for day in days],
    )
    lines_df = build_line_facts(frame(spark, "stg_orders", sales))
    assert collect_sorted_rows(
        detect_phantom_stock(lines_df, stock_df, REPORT_DATE, 0.01), "silent_days"
    ) == [(5,), (28,), (40,)]
    reorder_points_df = compute_reorder_points(
        lines_df, stock_df, REPORT_DATE, lead_days=2, service_level=0.95
    ).filter("sku_id = 40")
    assert collect_sorted_rows(reorder_points_df, "in_days", "mean_units") == [
        (90, 50 / 90)
    ]
