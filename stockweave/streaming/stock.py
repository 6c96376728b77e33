"""Streaming queries that track store stock: latest counts and intraday sellout alerts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    date_add,
    date_sub,
    desc,
    lit,
    pmod,
)
from pyspark.sql.streaming import StreamingQuery

from stockweave.inventory.ledger import PAIR_KEYS, known_stock
from stockweave.models.facts import STOCK_KEY, with_line_columns
from stockweave.operators.hot_keys import get_row_limit
from stockweave.operators.joins import broadcast_if_small, lookup, prefilter
from stockweave.operators.rows import first_per_key
from stockweave.operators.running import sum_before, with_running_aggregates
from stockweave.operators.upsert import fold_in, upsert
from stockweave.sales.trends import sales_date
from stockweave.sources.scratch import reliable_checkpoint, persisted
from stockweave.sources.tables import Namespace, Progress
from stockweave.streaming.batches import feed_table, has_batch, tidy

# Stores report their counts individually, so a batch rewrites only the partitions that contain its stores.
STORE_GROUPS_SETTING = "spark.stockweave.storeGroups"
DEFAULT_STORE_GROUPS = 16

_PAIR_DAY_KEYS = ["sales_date", *PAIR_KEYS]


def keep_current_stock(
    stock_counts: DataFrame, target: Namespace, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest count per store-SKU pair in ``current_stock``, breaking ties by lowest quantity.

    The number of store groups is fixed when the table is first written.
    """
    table = target.table("current_stock")
    configured_groups = int(
        target.spark.conf.get(STORE_GROUPS_SETTING, str(DEFAULT_STORE_GROUPS))
    )
    n_groups = (
        table.progress().get("store_groups", DEFAULT_STORE_GROUPS)
        if table.exists()
        else configured_groups
    )

    def apply_batch(batch_df: DataFrame, progress: Progress) -> None:
        with persisted(_get_latest_counts(batch_df)) as latest_counts:
            fold_in(
                table,
                latest_counts,
                ["store_group", *PAIR_KEYS],
                _get_latest_counts,
                {**progress, "store_groups": n_groups},
            )

    counts = stock_counts.dropna(subset=STOCK_KEY).select(
        *PAIR_KEYS,
        "snapshot_date",
        "closing_qty",
        pmod(F.hash("store_id"), lit(n_groups)).alias("store_group"),
    )
    return feed_table(counts, table, apply_batch, every)


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    return first_per_key(
        counts, PAIR_KEYS, [desc("snapshot_date"), asc_nulls_last("closing_qty")]
    )


def raise_sellout_alerts(
    orders: DataFrame,
    stock_counts: DataFrame,
    target: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert an alert into ``sellout_alerts`` when a day's sales exhaust the previous day's closing stock.

    A late line can move the sellout time back to any earlier sale, so sales are stored in
    ``sale_moments`` and each store, SKU and date in a batch is recomputed from all of its sales.
    If a batch has too many keys to prefilter cheaply, the affected dates are recomputed in full.
    """
    alerts_table = target.table("sellout_alerts")
    sales_table = target.table("sale_moments")

    def apply_batch(batch_df: DataFrame, progress: Progress) -> None:
        if not has_batch(sales_table, progress):
            sales_table.append(batch_df, progress)
            tidy(sales_table)
        affected_keys = reliable_checkpoint(batch_df.select(*_PAIR_DAY_KEYS).distinct())
        sales_dates = sales_table.partitions_of(affected_keys)
        sales_history = prefilter(sales_table.read(sales_dates), affected_keys)
        with persisted(
            find_sellouts(sales_history, _get_opening_stock(stock_counts, sales_dates))
        ) as alerts:
            upsert(alerts_table, alerts, _PAIR_DAY_KEYS, progress)

    sales = (
        with_line_columns(orders)
        .filter(col("quantity") > 0)
        .select(sales_date(), *PAIR_KEYS, "order_ts", "quantity")
    )
    return feed_table(sales.dropna(), alerts_table, apply_batch, every)


def _get_opening_stock(
    stock_counts: DataFrame, sales_dates: Collection[str]
) -> DataFrame:
    previous_day_counts = stock_counts.filter(
        col("snapshot_date").isin([date_sub(lit(day), 1) for day in sales_dates])
    )
    return (
        known_stock(previous_day_counts)
        .filter(col("closing_qty") > 0)
        .select(
            date_add("snapshot_date", 1).alias("sales_date"),
            *PAIR_KEYS,
            col("closing_qty").alias("opening_qty"),
        )
    )


def find_sellouts(sales: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Return each store, SKU and date whose ``sales`` reach its ``opening_qty``, with the sellout timestamp.

    Sold-out pairs are identified from daily totals first, so only their sales need to be sorted.
    """
    units = col("quantity")
    opening_qty = col("opening_qty")
    sold_earlier = col("sold_earlier")
    daily_totals = sales.groupBy(*_PAIR_DAY_KEYS).agg(
        F.sum(units).alias("units_sold"), count("*").alias("n_sales")
    )
    sold_out = reliable_checkpoint(
        daily_totals.join(opening_stock, _PAIR_DAY_KEYS).filter(
            col("units_sold") >= opening_qty
        )
    )
    has_hot_keys = not sold_out.filter(
        col("n_sales") > get_row_limit(sales.sparkSession)
    ).isEmpty()

    sales_by_ts = (
        lookup(
            sales, broadcast_if_small(sold_out.drop("n_sales")), _PAIR_DAY_KEYS, "inner"
        )
        .groupBy(
            *_PAIR_DAY_KEYS,
            "opening_qty",
            "units_sold",
            col("order_ts").alias("sold_out_at"),
        )
        .agg(F.sum(units).alias("quantity"))
    )
    return (
        with_running_aggregates(
            sales_by_ts,
            _PAIR_DAY_KEYS,
            [asc("sold_out_at")],
            has_hot_keys,
            sold_earlier=sum_before(units),
        )
        .filter((sold_earlier < opening_qty) & (sold_earlier + units >= opening_qty))
        .select(*_PAIR_DAY_KEYS, "opening_qty", "units_sold", "sold_out_at")
    )
