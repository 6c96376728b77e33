"""Tests that streaming output is independent of batching, arrival order, restarts and crashes."""

import os
import shutil
from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from stockweave.cli import main
from stockweave.functions.local_time import local_hour
from stockweave.functions.money import line_revenue
from stockweave.models.dimensions import with_product, with_store
from stockweave.models.star import StagedStar
from stockweave.sales.trends import daily_trend
from stockweave.sources.files import Folder
from stockweave.sources.tables import Namespace, Table
from stockweave.streaming.lines import append_lines
from stockweave.streaming.stock import STORE_GROUPS_SETTING, find_sellouts
from tests.messy_tables import generate_messy_tables
from tests.support import (
    HUGE_DATA_CONF,
    build_arrow_table,
    collect_sorted_rows,
    write_tables,
)

ORDERS = "stg_orders"
COUNTS = "stg_inventory_snapshots"

# Stream name -> (source table, sink table, required lookup tables).
STREAMS = {
    "order-lines": (ORDERS, "order_lines", []),
    "distinct-lines": (ORDERS, "distinct_order_lines", []),
    "order-totals": (ORDERS, "order_totals", []),
    "hourly-revenue": (ORDERS, "hourly_revenue", ["dim_store", "dim_sku"]),
    "daily-trend": (ORDERS, "live_sales_trend", []),
    "current-stock": (COUNTS, "current_stock", []),
    "sellout-alerts": (ORDERS, "sellout_alerts", ["closing_inv_snapshot"]),
}


class StreamHarness:
    """Runs a stream with an isolated input directory and target namespace."""

    def __init__(self, spark, name, base_dir, staging_dir):
        self.spark = spark
        self.name = name
        self.inbox = base_dir / "inbox"
        self.file_kind, self.table, lookups = STREAMS[name]
        self.inbox.mkdir(parents=True)
        self.target = Namespace.create(spark, str(base_dir / "target"))
        for lookup in lookups:
            self.target.replace(lookup, StagedStar(spark, staging_dir).model(lookup))

    def deliver(self, rows, days_old=0):
        file = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(build_arrow_table(self.file_kind, rows), file)
        os.utime(file, (0, file.stat().st_mtime - days_old * 86_400))
        return self

    def run(self):
        main(["stream", self.name, str(self.inbox), self.target.path], self.spark)
        return self.target.read(self.table)


def line(order_id, at, quantity=1, loaded="2026-04-15"):
    return order_id, at, 1, 7, quantity, "10.00", None, loaded


def compute_batch_result(name, star):
    """Compute a stream's expected output by processing all of its input as one batch."""
    n_lines = count("*").alias("n_lines")
    units = F.sum("quantity")
    revenue = F.sum(line_revenue())
    if name == "order-lines":
        return star.model("order_lines")
    if name == "distinct-lines":
        return star.tables.read(ORDERS).drop("loaded_at").distinct()
    if name == "daily-trend":
        return daily_trend(star.lines)
    if name == "order-totals":
        by_order = star.lines.dropna(subset="order_id").groupBy("order_id")
        return by_order.agg(
            F.min("order_ts").alias("first_ts"), n_lines, revenue.alias("total_revenue")
        )
    if name == "hourly-revenue":
        lines = with_product(
            with_store(star.lines, star.dim_store, "city"), star.dim_sku, "category"
        )
        by_hour = lines.groupBy(
            local_hour(col("order_ts")).alias("hour_ist"), "city", "category"
        )
        return by_hour.agg(
            n_lines, units.alias("total_units"), revenue.alias("revenue")
        ).dropna(subset="hour_ist")
    if name == "current-stock":
        by_store_sku = (
            star.model("closing_inv_snapshot")
            .dropna(subset="id")
            .groupBy("store_id", "sku_id")
        )
        return by_store_sku.agg(
            F.max(struct("snapshot_date", "closing_qty")).alias("last")
        ).select("sku_id", "last.*")
    sales = star.lines.filter("quantity > 0").withColumnRenamed(
        "order_date_ist", "sales_date"
    )
    opening_stock = star.model("closing_inv_snapshot").filter("closing_qty > 0")
    opening_stock = opening_stock.selectExpr(
        "snapshot_date + 1 AS sales_date",
        "store_id",
        "sku_id",
        "closing_qty AS opening_qty",
    )
    return find_sellouts(sales, opening_stock)


@pytest.fixture
def stream(spark, tmp_path):
    staging_dir = write_tables(
        tmp_path / "staging",
        stg_store_master=[(1, "Main Road", "Pune")],
        stg_sku_master=[(7, "Milk", "DAIRY")],
        stg_inventory_snapshots=[("2026-04-01", 1, 7, 5), ("2026-04-01", 1, 7, 9)],
    )
    return lambda name: StreamHarness(spark, name, tmp_path, staging_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_ordering_old_files_and_crashes(
    spark, tmp_path, messy_dir, monkeypatch, name
):
    single_batch, multi_batch = (
        StreamHarness(spark, name, tmp_path / subdir, messy_dir)
        for subdir in ("at_once", "piecemeal")
    )
    rows = generate_messy_tables(seed=7)[single_batch.file_kind]
    expected = collect_sorted_rows(single_batch.deliver(rows).run())
    Random(1).shuffle(rows)
    original_add_text = Folder.add_text

    def publish_and_crash(*args):
        original_add_text(*args)
        raise OSError("made-up crash before the batch is committed")

    multi_batch.deliver(rows[0::3]).run()
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patched.setattr(Folder, "add_text", publish_and_crash)
        multi_batch.deliver(rows[1::3]).run()
    assert len(expected) > 5
    stream_result = multi_batch.deliver(rows[2::3], days_old=365).run()
    assert collect_sorted_rows(stream_result) == expected
    batch_result = compute_batch_result(name, StagedStar(spark, messy_dir))
    assert collect_sorted_rows(
        stream_result, *batch_result.columns
    ) == collect_sorted_rows(batch_result)


def test_stream_rejects_table_ahead_of_checkpoint(spark, stream):
    harness = stream("order-lines").deliver([line(1, None)])
    existing = spark.sql("SELECT 1 AS id, current_date AS order_date_ist")
    harness.target.table("order_lines").replace(existing, {"batch_id": 9})
    with pytest.raises(StreamingQueryException, match="count rows twice"):
        harness.run()


def test_stream_rejects_table_copied_without_checkpoint(spark, stream, tmp_path):
    harness = stream("order-lines")
    harness.deliver([line(1, None)]).run()
    copy_dir = shutil.copytree(
        harness.target.path, tmp_path / "copy", ignore=shutil.ignore_patterns("_stream")
    )
    harness.target = Namespace(spark, str(copy_dir))
    with pytest.raises(StreamingQueryException, match="count rows twice"):
        harness.deliver([line(2, None)]).run()


@pytest.mark.parametrize(
    "settings", [{}, HUGE_DATA_CONF], ids=["ordinary", "as if huge"]
)
def test_duplicates_are_dropped_regardless_of_lateness(stream, configure, settings):
    configure(settings)
    harness = stream("distinct-lines")
    harness.deliver([line(1, "2026-04-01"), line(2, None), line(3, "2030-01-01")]).run()
    result = harness.deliver(
        [
            line(1, "2026-04-01", loaded="2031-01-01"),
            line(2, None),
            line(4, "2001-01-01"),
        ]
    ).run()
    assert collect_sorted_rows(result, "order_id") == [(1,), (2,), (3,), (4,)]


def test_out_of_order_line_updates_order_date(stream):
    harness = stream("order-totals")
    harness.deliver([line(1, "2026-04-03"), line(None, "2026-04-03")]).run()
    assert collect_sorted_rows(
        harness.deliver([line(1, "2026-04-01", 2), line(1, None, None)]).run()
    ) == [
        (
            1,
            datetime(2026, 4, 1),
            datetime(2026, 4, 3),
            3,
            3,
            30,
            date(2026, 4, 1),
            2026_04_01_03,
        )
    ]


def test_order_batch_rewrites_only_affected_intraday_partitions(stream):
    harness = stream("order-totals")
    harness.deliver(
        [line(hour, f"2026-04-01 {hour:02}:00") for hour in range(1, 19)]
    ).run()
    table = harness.target.table("order_totals")
    dirs_before = set(table.folders())
    result = harness.deliver(
        [line(18, "2026-04-01 18:10"), line(19, "2026-04-01 18:20")]
    ).run()
    assert (len(dirs_before), len(dirs_before - set(table.folders()))) == (6, 1)
    assert collect_sorted_rows(result, "order_id", "n_lines") == [
        (order_id, 1 + (order_id == 18)) for order_id in range(1, 20)
    ]


def test_date_partitioned_order_totals_are_migrated(spark, stream):
    harness = stream("order-totals")
    existing = harness.deliver([line(1, "2026-04-01"), line(2, None)]).run()
    legacy_table = Table(
        spark, harness.target.table("order_totals").path, ["order_date_ist"]
    )
    legacy_table.replace(existing.drop("order_period"), legacy_table.progress())
    assert collect_sorted_rows(
        harness.deliver([line(1, "2026-04-02")]).run(), "order_id", "n_lines"
    ) == [(1, 2), (2, 1)]


def test_late_line_updates_revenue_for_its_local_hour(stream):
    harness = stream("hourly-revenue")
    harness.deliver([line(1, "2026-03-07 20:30"), line(2, "2026-04-09 18:29")]).run()
    assert collect_sorted_rows(
        harness.deliver([line(3, "2026-03-07 21:29", 2)]).run().drop("sales_date")
    ) == [
        (datetime(2026, 3, 8, 2), "Pune", "dairy", 2, 3, 30),
        (datetime(2026, 4, 9, 23), "Pune", "dairy", 1, 1, 10),
    ]


def test_late_line_updates_next_day_drop_flag_without_double_counting_order(stream):
    harness = stream("daily-trend")
    initial_trend = harness.deliver(
        [line(1, "2026-04-01"), line(2, "2026-04-02")]
    ).run()
    assert initial_trend.filter("is_20_pct_drop_flag = 1").isEmpty()
    assert collect_sorted_rows(harness.deliver([line(1, "2026-04-01")]).run()) == [
        (date(2026, 4, 1), 1, 2, 20, None, 0),
        (date(2026, 4, 2), 1, 1, 10, 20, 1),
    ]


def test_older_snapshot_does_not_overwrite_newer_snapshot(stream, configure):
    configure({STORE_GROUPS_SETTING: "1000"})
    harness = stream("current-stock")
    harness.deliver([("2026-04-02", 1, 7, None), ("2026-04-02", 1, 8, 6)]).run()
    configure({STORE_GROUPS_SETTING: "3"})
    result = harness.deliver(
        [("2026-04-01", 1, 7, 3), ("2026-04-02", 1, 8, 4), (None, 1, 9, 1)]
    ).run()
    assert collect_sorted_rows(result.drop("store_group")) == [
        (1, 7, date(2026, 4, 2), None),
        (1, 8, date(2026, 4, 2), 4),
    ]


@pytest.mark.parametrize(
    "settings", [{}, HUGE_DATA_CONF], ids=["ordinary", "as if huge"]
)
def test_late_sale_moves_sellout_time_earlier(stream, configure, settings):
    configure(settings)
    harness = stream("sellout-alerts")
    assert (
        harness.deliver(
            [line(1, "2026-04-02 08:00", 2), line(2, "2026-04-02 08:10", 2)]
        )
        .run()
        .isEmpty()
    )
    initial_alerts = harness.deliver(
        [
            line(3, "2026-04-02 12:00"),
            line(8, "0001-01-01"),
            line(9, "9999-12-31 23:59"),
        ]
    ).run()
    assert collect_sorted_rows(
        initial_alerts, "opening_qty", "units_sold", "sold_out_at"
    ) == [(5, 5, datetime(2026, 4, 2, 12))]
    updated_alerts = harness.deliver([line(4, "2026-04-01 18:30", 3)]).run()
    assert collect_sorted_rows(
        updated_alerts, "opening_qty", "units_sold", "sold_out_at"
    ) == [(5, 8, datetime(2026, 4, 2, 8))]
