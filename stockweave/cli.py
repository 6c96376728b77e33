"""Command-line interface for the jobs: ``stockweave COMMAND [SOURCE] TARGET [options]``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from stockweave.allocation.inputs import PlanningInputs
from stockweave.functions.local_time import IST_OFFSET
from stockweave.ingest.feeds import FEEDS
from stockweave.plans import (
    live_build,
    merges,
    replenishment,
    reporting,
    sql_models,
    staging,
)
from stockweave.registry import STREAMS, parse_query_arguments, discover_queries
from stockweave.session import get_session
from stockweave.sources.csv_files import Delivery
from stockweave.sources.tables import Namespace
from stockweave.streaming.batches import arriving_files


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Failures raise an exception, resulting in a non-zero exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stockweave").setLevel(logging.INFO)
    spark = spark or get_session(f"stockweave {options.command}")
    if options.database and options.run is not _register:
        _register(spark, options)
    options.run(spark, options)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of CSV files into the staging tables."""
    staging.load_csv_files(
        spark, options.source, options.target, options.allow_missing_feeds
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the live tables from the staging tables."""
    live_build.build_star(
        spark, options.source, options.target, options.run_time, options.resume
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the four business reports from the live tables."""
    reporting.store_reports(spark, options.source, options.target, options.date)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the ingest, build and report steps end to end."""
    folders = options.source, options.target
    reporting.run_from_csv(
        spark, *folders, options.run_time, options.date, options.allow_missing_feeds
    )


def _allocate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Allocate warehouse stock from the planning tables, audit the result and issue the transfer orders."""
    target = Namespace.create(spark, options.target)
    requirement = None
    if options.from_sales:
        live = Namespace(spark, options.from_sales)
        requirement = replenishment.write_requirement(
            live.read("order_lines"),
            live.read("closing_inv_snapshot"),
            target,
            options.date,
            options.cover_days,
        )
    replenishment.replenish(
        PlanningInputs.read(Namespace(spark, options.source), requirement),
        target,
        options.date,
    )


def _merge_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a folder of CSV files into the live tables and refresh the reports."""
    delivery = Delivery.from_files(spark, options.source, FEEDS)
    merges.apply_delivery(
        delivery, Namespace(spark, options.target), options.run_time, options.date
    )


def _merge_products(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge product master updates into the live product dimension."""
    updates = Namespace(spark, options.source).read("sku_master_updates")
    merges.merge_product_updates(
        updates, Namespace(spark, options.target), options.run_time
    )


def _refresh_sales(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the daily sales table with newly staged order lines."""
    staged_orders = Namespace(spark, options.source).read("stg_orders")
    merges.update_daily_sales(staged_orders, Namespace.create(spark, options.target))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a table by streaming Parquet files as they arrive in a folder."""
    stream = STREAMS[options.name]
    target = Namespace.create(spark, options.target)
    source_df = arriving_files(spark, options.source, stream.reads)
    stream.start(
        source_df, *map(target.read, stream.lookups), target, options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query and save its output as result_NAME."""
    query = discover_queries()[options.name]
    result = query(spark, options.source, **parse_query_arguments(query, options.set))
    Namespace.create(spark, options.target).replace(
        f"result_{options.name}", result
    ).show(truncate=False)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run custom Spark SQL files on a folder of tables and save each result under its file's name."""
    source = Namespace(spark, options.source)
    target = Namespace.create(spark, options.target)
    sql_models.build_sql_models(options.files, source, target)


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the target's current and future tables in a Spark catalog database."""
    Namespace.create(spark, options.target).register(options.database)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files written by streams, and print folders that no table references."""
    target = Namespace(spark, options.target)
    for table in map(target.table, target.published()):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockweave", description="Retail data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    now = datetime.now(timezone.utc)
    shared_arguments = {
        "source": dict(help="folder to read"),
        "target": dict(help="folder of the stored tables"),
        "--run-time": dict(
            type=datetime.fromisoformat,
            default=now,
            help="UTC time to stamp rows with (default: now)",
        ),
        "--date": dict(
            type=date.fromisoformat,
            default=(now + IST_OFFSET).date(),
            help="local day (default: today)",
        ),
        "--allow-missing-feeds": dict(
            action="store_true", help="load a delivery even if a feed has no file"
        ),
    }

    def add_command(
        name: str, handler: Callable, *arguments: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="NAME", help=", ".join(names)
            )
        for argument in arguments:
            subparser.add_argument(argument, **shared_arguments[argument])
        database_argument = "database" if handler is _register else "--database"
        subparser.add_argument(
            database_argument,
            help="catalog database, made if missing, that names the target's tables",
        )
        return subparser

    folders = ("source", "target")
    add_command("ingest", _ingest, *folders, "--allow-missing-feeds")
    build_parser = add_command("build", _build, *folders, "--run-time")
    build_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep tables already built from the same input",
    )
    add_command("report", _report, *folders, "--date")
    add_command("run", _run, *folders, "--run-time", "--date", "--allow-missing-feeds")

    allocate_parser = add_command("allocate", _allocate, *folders, "--date")
    allocate_parser.add_argument(
        "--from-sales",
        metavar="LIVE",
        help="derive requirements from this folder's live tables",
    )
    allocate_parser.add_argument(
        "--cover-days",
        type=int,
        default=replenishment.TARGET_COVER_DAYS,
        help="days to stock for",
    )

    add_command("merge-delivery", _merge_delivery, *folders, "--run-time", "--date")
    add_command("merge-products", _merge_products, *folders, "--run-time")
    add_command("refresh-sales", _refresh_sales, *folders)
    stream_parser = add_command("stream", _stream, *folders, names=list(STREAMS))
    stream_parser.add_argument(
        "--every",
        help='polling interval such as "5 minutes" (default: catch up and stop)',
    )

    query_parser = add_command(
        "query", _query, *folders, names=list(discover_queries())
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="such as ranks=5",
    )
    add_command("sql", _sql, *folders).add_argument(
        "files", nargs="+", type=Path, help="one query each, run in this order"
    )
    add_command("register", _register, "target")
    add_command("compact", _compact, "target")
    return parser
