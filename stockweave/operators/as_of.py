"""As-of (point-in-time) join: look up the value in effect at the time of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lead

from stockweave.operators.hot_keys import find_keys_above_limit
from stockweave.operators.joins import broadcast_if_small, null_safe_lookup
from stockweave.operators.rows import union_all
from stockweave.operators.running import last_before, with_running_aggregates
from stockweave.sources.scratch import reliable_checkpoint

# Maximum changes per key for the range join, which compares each event with every change for its key.
MAX_SHORT_HISTORY_ROWS = 32


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    time: str,
    value: str,
    short_history: int = MAX_SHORT_HISTORY_ROWS,
) -> DataFrame:
    """Join each event to the ``value`` of the latest change for its key at or before its ``time``.

    ``changes`` must have at most one row per key and time, with no null keys or values. A null time
    marks an initial value with no lower bound. Events before a key's first change get null.

    Most keys change rarely and use a range join on validity intervals. That would be quadratic for
    frequently changing keys, so their event and change times are merged into a sorted timeline
    and forward-filled instead.
    """
    changes = reliable_checkpoint(changes.select(key, time, value))
    hot_keys = reliable_checkpoint(find_keys_above_limit(changes, [key], short_history))
    if hot_keys.isEmpty():
        return _as_of_range_join(events, changes, key, time, value)

    hot_keys = broadcast_if_small(hot_keys)
    return union_all(
        join_fn(
            events.join(hot_keys, key, how),
            changes.join(hot_keys, key, how),
            key,
            time,
            value,
        )
        for join_fn, how in (
            (_as_of_range_join, "left_anti"),
            (_as_of_timeline_join, "left_semi"),
        )
    ).select(*events.columns, value)


def _as_of_range_join(
    events: DataFrame, changes: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    next_change_time = lead(time).over(
        Window.partitionBy(key).orderBy(asc_nulls_first(time))
    )
    intervals = changes.select(key, time, next_change_time, value).toDF(
        "_key", "_since", "_until", value
    )
    valid_from = col("_since")
    valid_to = col("_until")
    in_interval = (valid_from.isNull() | (valid_from <= col(time))) & (
        valid_to.isNull() | (col(time) < valid_to)
    )
    # As in null_safe_lookup, null-safe equality lets Spark split hot keys.
    keys_match = col(key).eqNullSafe(col("_key"))
    return events.join(intervals, keys_match & in_interval, "left").select(
        *events.columns, value
    )


def _as_of_timeline_join(
    events: DataFrame, changes: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    time_points = (
        union_all([changes, events.select(key, time)])
        .groupBy(key, time)
        .agg(F.max(value).alias(value))
    )
    timeline = with_running_aggregates(
        time_points,
        [key],
        [asc_nulls_first(time)],
        split=True,
        _earlier=last_before(col(value)),
    )
    return null_safe_lookup(
        events,
        timeline.select(key, time, coalesce(value, "_earlier").alias(value)),
        [key, time],
    )
