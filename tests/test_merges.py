"""Tests that merges are idempotent, independent of input batching, and rewrite only affected partitions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr

from stockweave.cli import main
from stockweave.functions.money import money_as_double
from stockweave.models.facts import (
    build_line_facts,
    stock_facts,
    build_stored_line_facts,
)
from stockweave.models.star import StagedStar
from stockweave.plans import merges
from stockweave.sql_specs import load_sql
from tests.support import (
    HUGE_DATA_CONF,
    assert_matches_sql,
    frame,
    collect_sorted_rows,
    write_tables,
)

RUN_TIME = datetime(2026, 4, 15)
FIRST = date(2026, 4, 1)
SECOND = date(2026, 4, 2)
THIRD = date(2026, 4, 3)


def line(order_id, order_date, quantity=1, loaded="2026-04-05"):
    return (
        order_id,
        order_date and f"{order_date} 06:00",
        1,
        7,
        quantity,
        "2.00",
        None,
        loaded,
    )


def test_product_merge_is_idempotent_and_independent_of_batching(
    spark, messy_dir, target
):
    star = StagedStar(spark, messy_dir)
    table = target.table("dim_sku")
    table.replace(star.dim_sku.dropna(subset="id"))
    updates = star.tables.read("sku_master_updates")
    for remainder in (2, 0, 1):
        merges.merge_product_updates(
            updates.filter(col("update_id") % 3 == remainder), target, RUN_TIME
        )
    merged = money_as_double(table.read().drop("updated_timestamp", "update_id"))
    assert_matches_sql(
        merged,
        messy_dir,
        f"SELECT * EXCLUDE (change_type) FROM ({load_sql('upsert_dim_sku')})",
    )

    version = table.version()
    main(["merge-products", messy_dir, target.path], spark)
    assert table.version() == version


def test_stock_merge_rewrites_only_changed_partitions(spark, target):
    table = target.table("closing_inv_snapshot")
    existing_rows = [
        (FIRST, 1, 7, 5),
        (SECOND, 1, 7, 5),
        (SECOND, 1, 8, None),
        (None, None, 7, 5),
    ]
    table.replace(
        stock_facts(frame(spark, "stg_inventory_snapshots", existing_rows), RUN_TIME)
    )
    unchanged_dirs = table.folders([FIRST])
    update_rows = [
        (FIRST, 1, 7, 9),
        (SECOND, 1, 7, None),
        (SECOND, 1, 8, 3),
        (THIRD, 1, 7, None),
        (None, None, 7, 4),
    ]
    updates = frame(spark, "stg_inventory_snapshots", update_rows)

    assert collect_sorted_rows(
        merges.merge_stock_counts(updates, target, RUN_TIME)
    ) == [
        (None, None, 7, "updated"),
        (SECOND, 1, 8, "updated"),
        (THIRD, 1, 7, "inserted"),
    ]
    assert merges.merge_stock_counts(updates, target, RUN_TIME).isEmpty()
    assert (table.version(), table.folders([FIRST])) == (2, unchanged_dirs)
    rebuilt = stock_facts(
        frame(spark, "stg_inventory_snapshots", existing_rows + update_rows), RUN_TIME
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(rebuilt)


def test_resent_order_replaces_all_its_lines_across_partitions(spark, target):
    table = target.table("order_lines")
    existing_rows = [line(1, FIRST), line(1, None), line(2, SECOND), line(None, FIRST)]
    table.replace(build_line_facts(frame(spark, "stg_orders", existing_rows)))
    unchanged_dirs = table.folders([SECOND])
    updates = frame(
        spark, "stg_orders", [line(1, THIRD), line(1, THIRD), line(None, THIRD)]
    )

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        merges.merge_orders(
            updates.withColumn("quantity", expr("1 div (quantity - 1)")), target
        )
    assert table.version() == 1

    for _ in range(2):
        merges.merge_orders(updates, target)
        merged = collect_sorted_rows(table.read(), "order_id", "order_date_ist")
        assert merged == [(None, FIRST), (1, THIRD), (1, THIRD), (2, SECOND)]
    assert table.folders([SECOND]) == unchanged_dirs
    assert collect_sorted_rows(
        target.read("lines_without_order"), "order_date_ist"
    ) == [(THIRD,)]


def test_daily_sales_refresh_recomputes_only_dates_with_new_lines(
    spark, tmp_path, target
):
    table = target.table("daily_sales")
    initial_rows = [line(1, FIRST), line(2, SECOND), line(3, None)]
    late_rows = [line(2, SECOND, 4, "2026-04-05 00:00:00.000001")]
    late_rows += [line(4, None, 1, "2026-04-06"), line(5, THIRD, 1, "2026-04-06")]
    main(
        [
            "refresh-sales",
            write_tables(tmp_path / "early", stg_orders=initial_rows),
            target.path,
        ],
        spark,
    )
    unchanged_dirs = table.folders([FIRST])

    full_input_dir = write_tables(tmp_path / "all", stg_orders=initial_rows + late_rows)
    for _ in range(2):
        main(["refresh-sales", full_input_dir, target.path], spark)
    totals = collect_sorted_rows(
        table.read(), "sales_date", "total_orders", "total_units"
    )
    assert totals == [(None, 2, 2), (FIRST, 1, 1), (SECOND, 1, 5), (THIRD, 1, 1)]
    assert (table.version(), table.folders([FIRST])) == (2, unchanged_dirs)


def test_late_line_with_load_time_equal_to_watermark_is_not_skipped(spark, target):
    lines = [line(1, FIRST, loaded="2026-04-04"), line(2, SECOND), line(3, SECOND)]
    for n_staged in (2, 3, 3):
        merges.update_daily_sales(frame(spark, "stg_orders", lines[:n_staged]), target)
    assert collect_sorted_rows(
        target.read("daily_sales"), "sales_date", "total_orders"
    ) == [(FIRST, 1), (SECOND, 2)]
    assert target.table("daily_sales").version() == 2


def test_shuffled_merge_avoids_small_files(spark, target, configure):
    configure({**HUGE_DATA_CONF, "spark.sql.shuffle.partitions": "16"})
    table = target.table("order_lines")
    staged = [line(n, (FIRST, SECOND)[n % 2]) for n in range(200)]
    table.replace(build_stored_line_facts(frame(spark, "stg_orders", staged)))
    merges.merge_orders(frame(spark, "stg_orders", staged[:2]), target)
    assert (table.read().count(), len(table.read().inputFiles())) == (200, 2)


def test_merges_handle_extreme_sentinel_timestamps(spark, target):
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 00:00:00", "9999-12-31 23:59:59"]
    staged = frame(
        spark,
        "stg_orders",
        [(1, ts, 1, 7, 1, "2.00", None, "2026-04-05") for ts in timestamps],
    )
    for _ in range(2):
        merges.merge_orders(staged, target)
        merges.update_daily_sales(staged, target)
    expected_dates = [("+10000-01-01",), ("0001-01-01",), ("1582-10-10",)]
    assert (
        collect_sorted_rows(
            target.read("order_lines").selectExpr("string(order_date_ist)")
        )
        == expected_dates
    )
    assert (
        collect_sorted_rows(target.read("daily_sales").selectExpr("string(sales_date)"))
        == expected_dates
    )
