"""Helpers for joining a large DataFrame to one of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from stockweave.sources.task_sizes import parse_byte_size

# Spark stores a row as one word per column, one extra word, and the bytes of any variable-length values.
_WORD_BYTES = 8
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)

# Above this many keys per 64-bit slot, the Bloom filter's false positive rate is too high to be useful.
_KEYS_PER_BLOOM_SLOT = 32


def lookup(
    rows: DataFrame, index: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table ``index`` of any size; null join keys never match."""
    return null_safe_lookup(rows, index.dropna(subset=on), on, how)


def null_safe_lookup(
    rows: DataFrame, index: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup`, but with null-safe equality on the join keys.

    Spark broadcasts ``index`` if it is below the session's threshold. Otherwise it shuffles both
    sides and splits skewed partitions, unless an aggregation before or after the join shares
    the join's partitioning. A null-safe join never shares its partitioning with an aggregation.
    """
    aliases = {key: f"_index_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(index.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_merge_hint(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, to avoid broadcasting a side that grows with the other one.

    Spark underestimates highly compressed ids and would broadcast them even when building the hash table is the bottleneck.
    """
    return rows.hint("merge")


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure ``rows`` against the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    string_cols = [
        F.col(c.name).cast("string")
        for c in rows.schema
        if not isinstance(c.dataType, _FIXED_WIDTH_TYPES)
    ]
    n_rows, *string_bytes = rows.agg(
        count("*"), *[F.sum(octet_length(col)) for col in string_cols]
    ).first()
    size_bytes = n_rows * (len(rows.columns) + 1) * _WORD_BYTES + sum(
        filter(None, string_bytes)
    )
    return size_bytes <= _broadcast_limit(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if their measured size is within the broadcast threshold.

    Intended for a small result derived from a large table. Spark would estimate it at the size
    of that table until it has already shuffled the other side of the join.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply an approximate semi join on the columns of ``keys_df`` without shuffling ``rows``.

    This is only an optimization for a later step: hash collisions leave false positives. If the
    hashes of ``keys_df`` are too large to broadcast, a Bloom filter is broadcast instead. If that
    filter would be saturated, all rows are kept.
    """
    return split_by_prefilter(rows, keys_df)[0]


def split_by_prefilter(
    rows: DataFrame, keys_df: DataFrame, max_bytes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and non-matches using a :func:`prefilter` of at most ``max_bytes``."""
    max_bytes = _broadcast_limit(rows.sparkSession) if max_bytes is None else max_bytes

    def split_by_match(
        filter_df: DataFrame, is_match: Column
    ) -> tuple[DataFrame, DataFrame]:
        filter_df = broadcast(filter_df)
        return rows.join(filter_df, is_match, "left_semi"), rows.join(
            filter_df, is_match, "left_anti"
        )

    row_hash = xxhash64(
        *[F.col(name).try_cast(rows.schema[name].dataType) for name in keys_df.columns]
    )
    n_keys = keys_df.count()
    if n_keys * 2 * _WORD_BYTES <= max_bytes:
        hashes = keys_df.select(row_hash.alias("_hash"))
        return split_by_match(hashes, row_hash == hashes["_hash"])
    n_slots = max_bytes // (3 * _WORD_BYTES)
    if n_keys > n_slots * _KEYS_PER_BLOOM_SLOT:
        return rows, rows.limit(0)

    slot = pmod(row_hash, lit(n_slots))
    bit_positions = [
        shiftright(row_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    ]
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom = keys_df.groupBy(slot.alias("_slot")).agg(bit_or(bitmask).alias("_bits"))
    return split_by_match(
        bloom,
        (slot == bloom["_slot"]) & (bitmask.bitwiseAND(bloom["_bits"]) == bitmask),
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
