"""Running aggregates per key, with support for keys too large for a single task.

A window sends all rows of a key to one task. With ``split``, rows are instead range-partitioned
evenly, so a key may span several partitions. Each chunk (the rows of one key in one partition)
is aggregated independently, and the results are combined using one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from stockweave.functions.numeric import zero_if_null
from stockweave.operators.joins import null_safe_lookup
from stockweave.sources.scratch import reliable_checkpoint

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over rows with the same key.

    Attributes:
        value: the expression to aggregate.
        aggregate: the aggregate function; it must give the same result when applied to its own partial results.
        frame: the window frame bounds, as row offsets.
        merge: combines the within-chunk result with the cross-chunk result, which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    frame: tuple[int, int]
    merge: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, value: Column | None = None) -> Column:
        """Aggregate ``self.value``, or the partial results in ``value`` if given, over the window frame."""
        return self.aggregate(self.value if value is None else value).over(
            window.rowsBetween(*self.frame)
        )


def sum_before(amount: Column) -> RunningAggregate:
    """Sum ``amount`` over the preceding rows of the key; the first row gets 0."""
    return RunningAggregate(
        amount,
        F.sum,
        _PRECEDING_ROWS,
        lambda within, across: zero_if_null(within) + zero_if_null(across),
    )


def key_total(amount: Column) -> RunningAggregate:
    """Sum ``amount`` over all rows of the key."""
    return RunningAggregate(
        amount, F.sum, _ALL_ROWS, lambda within, across: coalesce(across, within)
    )


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null ``value`` from the preceding rows of the key."""
    return RunningAggregate(
        value, partial(last, ignorenulls=True), _PRECEDING_ROWS, coalesce
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    split: bool,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add the aggregates in ``columns``, computed per key in ``order``; null is treated as a regular key value.

    Without ``split`` this uses a plain window. With it, the result is the same but each task
    processes only one range of rows, at the cost of a second shuffle and a checkpoint.
    """
    if not split:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {
                name: agg.merge(agg.over(window), lit(None))
                for name, agg in columns.items()
            }
        )

    chunk_window = Window.partitionBy("_range", *keys).orderBy(*order)
    full_chunk_window = chunk_window.rowsBetween(*_ALL_ROWS)
    summary = struct(
        *[
            agg.aggregate(agg.value).over(full_chunk_window).alias(name)
            for name, agg in columns.items()
        ]
    )
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same ranges.
    chunks = reliable_checkpoint(
        df.repartitionByRange(*keys, *order)
        .withColumn("_range", spark_partition_id())
        .repartitionById(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_range"
        )
        .select(
            "*",
            *[agg.over(chunk_window).alias(name) for name, agg in columns.items()],
            when(row_number().over(chunk_window) == 1, summary).alias("_summary"),
        )
    )

    cross_chunk_window = Window.partitionBy(*keys).orderBy("_range")
    cross_chunk_aggs = [
        agg.over(cross_chunk_window, col("_summary")[name]).alias(name)
        for name, agg in columns.items()
    ]
    n_chunks = count("*").over(cross_chunk_window.rowsBetween(*_ALL_ROWS))
    split_keys = (
        chunks.dropna(subset="_summary")
        .select(
            "_range",
            *keys,
            when(n_chunks > 1, struct(*cross_chunk_aggs)).alias("_across"),
        )
        .dropna(subset="_across")
    )
    # Only the first and last key of a range can be split, so the broadcast has at most two rows per shuffle partition.
    return (
        null_safe_lookup(chunks, broadcast(split_keys), ["_range", *keys])
        .withColumns(
            {
                name: agg.merge(col(name), col("_across")[name])
                for name, agg in columns.items()
            }
        )
        .drop("_range", "_summary", "_across")
    )
