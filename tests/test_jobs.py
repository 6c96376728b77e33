"""Test jobs end to end through the CLI, including how they handle step failures."""

import logging
import re
from dataclasses import replace
from datetime import date, datetime
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from stockweave.cli import main
from stockweave.functions.money import money_as_double
from stockweave.ingest.feeds import STAGING_TABLES
from stockweave.models.star import LIVE_MODELS
from stockweave.plans.live_build import build_star
from stockweave.plans.staging import IncompleteDelivery
from stockweave.plans.steps import StepFailed, run_concurrently
from stockweave.sql_specs import load_sql
from tests.messy_tables import generate_messy_tables
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    write_tables,
)

RUN_TIME = datetime(2026, 4, 15)
REPORT_DATE_ARGS = ["--date", "2026-04-14"]
RUN_TIME_ARGS = ["--run-time", RUN_TIME.isoformat()]

# Synthetic delivery with one non-numeric quantity and one record that has too many fields.
FEED_FILES = {
    "orders_week1.csv": [
        "Order ID,Order TS,Store-ID,SKU Id,Quantity,PRICE,Channel",
        "1,2026-04-07 10:00:00,1,7,14,10.00,app",
        "1,2026-04-07 10:00:00,1,8,two,3.00,app",
    ],
    "orders_week2.csv": [
        "order_id,order_ts,store_id,sku_id,quantity,price,Promo!",
        "2,2026-04-13T19:00:00,1,8,2.0,5,FLASH",
        "3,2026-04-13 19:00:00,1,8,1,1,250.00,FLASH",
    ],
    "store_master.csv": [
        "Store ID,Name,City",
        '1,"Main\nRoad",Pune',
        '1,"Main\nRoad",Pune',
    ],
    "sku_master.csv": ["SKU ID,Name,Category", "7,Milk,Dairy", "8,Curd,DAIRY"],
    "inventory_snapshots.csv": [
        "Snapshot Date,Store ID,SKU ID,Closing Qty",
        "2026-04-14,1,7,9",
        "2026-04-14,1,7,6",
    ],
}


def deliver(delivery_dir, files):
    delivery_dir.mkdir()
    for name, lines in files.items():
        (delivery_dir / name).write_text("\n".join(lines) + "\n")
    return str(delivery_dir)


def get_table_versions(target):
    return [target.table(model.name).version() for model in LIVE_MODELS]


def make_models_with_failure(model_name):
    def build_with_error(staged_df, run_time):
        return staged_df.select(
            raise_error("made-up failure").cast("string").alias("id")
        )

    return [
        replace(model, build=build_with_error) if model.name == model_name else model
        for model in LIVE_MODELS
    ]


def test_pipeline_builds_reports_from_csv_and_merges_later_deliveries(
    spark, tmp_path, target
):
    main(
        [
            "run",
            deliver(tmp_path / "first", FEED_FILES),
            target.path,
            *REPORT_DATE_ARGS,
            *RUN_TIME_ARGS,
        ],
        spark,
    )
    assert collect_sorted_rows(target.read("revenue_by_city_category")) == [
        ("Pune", "dairy", 150)
    ]
    assert collect_sorted_rows(target.read("top_skus_per_store")) == [
        (1, 7, 14, 1),
        (1, 8, 2, 2),
    ]
    assert collect_sorted_rows(target.read("days_of_cover")) == [(1, 7, 6, 2.0, 3.0)]
    assert collect_sorted_rows(target.read("daily_sales_trend")) == [
        (date(2026, 4, 7), 1, 14, 140, None, 0),
        (date(2026, 4, 14), 1, 2, 10, 140, 1),
    ]

    first_run_rows = {
        name: collect_sorted_rows(target.read(name)) for name in target.published()
    }
    main(
        [
            "run",
            str(tmp_path / "first"),
            target.path,
            *REPORT_DATE_ARGS,
            *RUN_TIME_ARGS,
        ],
        spark,
    )
    assert {
        name: collect_sorted_rows(target.read(name)) for name in target.published()
    } == first_run_rows

    corrections = {
        "orders_week2.csv": [
            FEED_FILES["orders_week2.csv"][0],
            "1,2026-04-08 10:00:00,1,7,1,9,",
            "x,,,",
        ],
        "inventory_snapshots.csv": [
            "snapshot_date,store_id,sku_id,closing_qty",
            "2026-04-14,1,7,4",
        ],
        "sku_master.csv": ["sku_id,category", "8,Chilled", ",Ignored"],
    }
    main(
        [
            "merge-delivery",
            deliver(tmp_path / "second", corrections),
            target.path,
            *REPORT_DATE_ARGS,
        ],
        spark,
    )
    assert collect_sorted_rows(target.read("order_lines"), "id", "quantity") == [
        ("1__7", 1),
        ("2__8", 2),
    ]
    assert collect_sorted_rows(target.read("closing_inv_snapshot"), "closing_qty") == [
        (4,)
    ]
    assert collect_sorted_rows(target.read("merge_quarantine"), "record_text") == [
        ("x,,,",)
    ]
    assert collect_sorted_rows(target.read("orders"), "order_id", "total_revenue") == [
        (1, 9),
        (2, 10),
    ]
    assert collect_sorted_rows(target.read("revenue_by_city_category")) == [
        ("Pune", "chilled", 10),
        ("Pune", "dairy", 9),
    ]

    (tmp_path / "inbox").mkdir()
    pq.write_table(
        build_arrow_table("stg_orders", [(5, "2026-04-09", 1, 9, 1, "1000")]),
        tmp_path / "inbox/late.parquet",
    )
    main(["stream", "order-lines", str(tmp_path / "inbox"), target.path], spark)
    main(["report", target.path, target.path, *REPORT_DATE_ARGS], spark)
    origins = collect_sorted_rows(target.read("order_lines"), "order_id", "origin")
    assert origins == [(1, "delivery"), (2, "staging"), (5, "staging")]
    for report, revenue_column in (
        ("revenue_by_city_category", "revenue"),
        ("daily_sales_trend", "total_revenue"),
    ):
        assert collect_sorted_rows(target.read(report).agg(F.sum(revenue_column))) == [
            (1019,)
        ]


def test_incomplete_delivery_is_rejected_before_any_write(spark, tmp_path, target):
    files = {
        name.replace("sku_master", "SKU_Master"): lines
        for name, lines in FEED_FILES.items()
    }
    input_dir = deliver(
        tmp_path / "csv",
        {**files, "orders_week2.csv": [], "store_master.csv": ["store_id"]},
    )
    target.replace("stg_orders", spark.range(3))
    with pytest.raises(
        IncompleteDelivery, match="no file of orders_week2, sku_master$"
    ):
        main(["run", input_dir, target.path], spark)
    assert (target.published(), target.table("stg_orders").version()) == (
        ["stg_orders"],
        1,
    )


def test_ingested_staging_tables_match_reference_sql(
    spark, messy_dir, tmp_path, target
):
    files = {}
    for _, _, file_name, header, text in generate_messy_tables(seed=7)["csv_records"]:
        files.setdefault(file_name, [header]).append(
            text if text.strip() else f'"{text}"'
        )
    main(["ingest", deliver(tmp_path / "csv", files), target.path], spark)
    for name in STAGING_TABLES:
        assert_matches_sql(
            money_as_double(target.read(name)),
            messy_dir,
            load_sql(name.replace("stg_", "ingest_")),
        )


def test_ingest_rerun_overwrites_staging_tables(spark, tmp_path, target, caplog):
    input_dir = deliver(
        tmp_path / "csv",
        {name: FEED_FILES[name] for name in ("orders_week1.csv", "orders_week2.csv")},
    )
    with caplog.at_level(logging.INFO, logger="stockweave"):
        for _ in range(2):
            main(["ingest", input_dir, target.path, "--allow-missing-feeds"], spark)
    assert "stg_orders: loaded 3 rows, refused 1 records" in caplog.messages
    warnings = [
        record.message for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert "stg_sku_master: loaded 0 rows, refused 0 records" in warnings
    assert collect_sorted_rows(target.read("load_report")) == [
        ("stg_inventory_snapshots", 0, 0, 0, 0),
        ("stg_orders", 4, 1, 3, 3),
        ("stg_sku_master", 0, 0, 0, 0),
        ("stg_store_master", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        target.read("quarantine"), "file_name", "record_text", "problem"
    ) == [
        ("orders_week1.csv", FEED_FILES["orders_week1.csv"][2], "bad_value"),
        ("orders_week2.csv", FEED_FILES["orders_week2.csv"][2], "too_many_fields"),
    ]


def test_pipeline_stops_at_first_failed_step(spark, tmp_path, target):
    with pytest.raises(StepFailed, match="finding files"):
        main(["run", str(tmp_path / "nowhere"), target.path], spark)
    assert get_table_versions(target) == [0] * 5


def test_concurrent_steps_all_finish_and_first_failure_is_reported(spark):
    start_barrier, completed_steps = Barrier(3), []

    def run_step(name):
        start_barrier.wait(timeout=30)
        completed_steps.append(int(name))

    with pytest.raises(StepFailed, match="stopped at one"):
        run_concurrently(spark, ["one", "two", "3"], run_step)
    assert completed_steps == [3]


def test_build_reports_failed_model_and_resumes_from_it(spark, messy_dir, target):
    with pytest.raises(StepFailed, match="order_lines"):
        build_star(
            spark,
            messy_dir,
            target.path,
            RUN_TIME,
            models=make_models_with_failure("order_lines"),
        )
    assert get_table_versions(target) == [1, 1, 0, 0, 0]

    main(
        ["build", messy_dir, target.path, "--resume", "--run-time", "2026-04-15T00:00"],
        spark,
    )
    assert get_table_versions(target) == [1] * 5
    assert_matches_sql(
        target.read("key_report"), messy_dir, load_sql("build_live_tables")
    )

    with pytest.raises(StepFailed, match="orders"):
        build_star(
            spark,
            messy_dir,
            target.path,
            RUN_TIME,
            models=make_models_with_failure("orders"),
        )
    assert get_table_versions(target) == [2, 1, 1, 1, 1]
    assert_matches_sql(
        money_as_double(target.read("orders")),
        messy_dir,
        load_sql("orders_latest_per_store_sku"),
    )


def test_resume_rebuilds_table_when_input_changes(spark, tmp_path, target):
    input_dir = write_tables(tmp_path / "staging", stg_sku_master=[(1, "Milk")])
    build_star(spark, input_dir, target.path, RUN_TIME, models=LIVE_MODELS[3:])
    write_tables(tmp_path / "newer", stg_sku_master=[(1, "Milk"), (2, "Curd")])
    (tmp_path / "staging/stg_sku_master.parquet").write_bytes(
        (tmp_path / "newer/stg_sku_master.parquet").read_bytes()
    )

    build_star(
        spark, input_dir, target.path, RUN_TIME, resume=True, models=LIVE_MODELS[3:]
    )
    assert get_table_versions(target) == [0, 0, 0, 2, 1]


def test_cli_runs_built_in_query(spark, messy_dir, target):
    main(["query", "check_warehouse_ids", messy_dir, target.path], spark)
    assert_matches_sql(
        target.read("result_check_warehouse_ids"),
        messy_dir,
        load_sql("check_warehouse_ids"),
    )


def test_cli_overrides_query_parameters(spark, messy_dir, target):
    command = ["query", "days_of_cover", messy_dir, target.path, "--set"]
    main([*command, "report_date=2026-04-09"], spark)
    rolling_cover_sql = load_sql("rolling_days_of_cover")
    expected_sql = f"SELECT * EXCLUDE (snapshot_date) FROM ({rolling_cover_sql}) WHERE snapshot_date = '2026-04-09'"
    assert_matches_sql(target.read("result_days_of_cover"), messy_dir, expected_sql)
    with pytest.raises(ValueError, match="no parameter day; it takes report_date"):
        main([*command, "day=2026-04-09"], spark)


def test_compaction_lists_unreferenced_directories_without_deleting_them(
    spark, target, capsys
):
    table = target.table("numbers")
    for _ in range(2):
        table.append(spark.range(1))
    appended_dirs = table.folders()
    main(["compact", target.path], spark)
    assert sorted(capsys.readouterr().out.split()) == sorted(appended_dirs)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(*appended_dirs))
        == [(0,), (0,)]
    )
