"""Streaming queries that maintain order lines and order totals. Each consumes a stream of staged order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, hour, lit, month, year
from pyspark.sql.streaming import StreamingQuery

from stockweave.functions.local_time import local_date, local_time
from stockweave.functions.money import line_revenue
from stockweave.models.facts import build_stored_line_facts, with_line_columns
from stockweave.operators.upsert import fold_in, not_yet_stored
from stockweave.sources.schemas import ORDER_LINE
from stockweave.sources.scratch import persisted
from stockweave.sources.tables import Namespace, Progress
from stockweave.streaming.batches import feed_table

# A batch rewrites only the periods in which its orders started. Bucketing by order ID would touch every partition.
_HOURS_PER_PERIOD = 3


def append_lines(
    orders: DataFrame, target: Namespace, every: str | None = None
) -> StreamingQuery:
    """Append every incoming line to ``order_lines``."""
    table = target.table("order_lines")
    return feed_table(build_stored_line_facts(orders), table, table.append, every)


def append_first_copies(
    orders: DataFrame, target: Namespace, every: str | None = None
) -> StreamingQuery:
    """Deduplicate lines, ignoring their load time, and append the new ones to ``distinct_order_lines``.

    Duplicates have the same order timestamp, so only the date partitions in the batch are scanned.
    """
    table = target.table("distinct_order_lines")

    def apply_batch(batch_df: DataFrame, progress: Progress) -> None:
        table.append(not_yet_stored(table, batch_df), progress)

    lines = orders.select(
        *ORDER_LINE.names, local_date(col("order_ts")).alias("order_date_ist")
    )
    return feed_table(lines, table, apply_batch, every)


def keep_order_totals(
    orders: DataFrame, target: Namespace, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per order in ``order_totals``, partitioned by the three-hour local period of its first line.

    ``order_period`` is the period's date and start hour, e.g. 2026040109. A date-partitioned table is migrated first.
    """
    table = target.table("order_totals")
    if table.exists() and "order_period" not in table.read().columns:
        table.replace(
            table.read().withColumn("order_period", _time_bucket(col("first_ts"))),
            table.progress(),
        )

    def apply_batch(batch_df: DataFrame, progress: Progress) -> None:
        with persisted(_total_by_order(batch_df)) as totals:
            fold_in(table, totals, ["order_id"], _total_by_order, progress)

    line_totals = with_line_columns(orders.dropna(subset="order_id")).select(
        "order_id",
        col("order_ts").alias("first_ts"),
        col("order_ts").alias("last_ts"),
        lit(1).alias("n_lines"),
        col("quantity").alias("units_sold"),
        line_revenue().alias("total_revenue"),
    )
    return feed_table(line_totals, table, apply_batch, every)


def _total_by_order(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *[
            F.sum(name).alias(name)
            for name in ("n_lines", "units_sold", "total_revenue")
        ],
        local_date(F.min("first_ts")).alias("order_date_ist"),
        _time_bucket(F.min("first_ts")).alias("order_period"),
    )


def _time_bucket(utc_ts: Column) -> Column:
    local_ts = local_time(utc_ts)
    date_key = (
        year(local_ts).cast("long") * 10_000 + month(local_ts) * 100 + day(local_ts)
    )
    return date_key * 100 + hour(local_ts) - hour(local_ts) % _HOURS_PER_PERIOD
