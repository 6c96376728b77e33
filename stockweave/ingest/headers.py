"""CSV header parsing: normalized names, name collisions, column positions and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    count_distinct,
    explode,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from stockweave.functions.csv_text import split_fields
from stockweave.functions.numeric import flag, sum_or_zero
from stockweave.functions.text import clean_name
from stockweave.ingest.feeds import KNOWN_COLUMNS, WEEK1_ORDERS, WEEK2_ORDERS
from stockweave.operators.rows import union_all

# Staged orders have this column even if neither weekly feed does.
GUARANTEED_ORDER_COLUMN = "promo"


def position_column_name(column_name: str) -> str:
    """Return the name of the :func:`parse_header_layouts` column that holds the index of ``column_name``."""
    return f"{column_name}_at"


def parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Return the field count, duplicate-name flag and known column positions for each ``header_line``.

    Positions are zero-based, with -1 for columns missing from the header.
    """
    names = col("names")
    return headers.withColumn("names", _clean_names()).select(
        "header_line",
        size(names).alias("header_width"),
        (size(array_distinct(names)) < size(names)).alias("header_clash"),
        *[
            (array_position(names, name) - 1)
            .cast("int")
            .alias(position_column_name(name))
            for name in KNOWN_COLUMNS.names
        ],
    )


def extract_header_fields(records: DataFrame) -> DataFrame:
    """Return one row per field of each feed's headers, with its normalized name and a collision flag."""
    name = clean_name(col("raw_name"))
    n_occurrences = size("names") - size(array_remove("names", name))
    return (
        records.groupBy("feed", "header_line")
        .agg(count_distinct("file_name").alias("n_files"))
        .withColumn("names", _clean_names())
        .select("*", posexplode(_raw_names()).alias("place", "raw_name"))
        .select(
            "feed",
            "header_line",
            (col("place") + 1).alias("field_position"),
            "raw_name",
            name.alias("clean_name"),
            flag(n_occurrences > 1).alias("clashes"),
            "n_files",
        )
    )


def detect_order_schema_drift(records: DataFrame) -> DataFrame:
    """Report whether each order column is kept, null-filled or dropped when aligning week 1 to week 2."""
    weekly_feeds = {"week1_records": WEEK1_ORDERS, "week2_records": WEEK2_ORDERS}
    column_counts = (
        records.filter(col("feed").isin(*weekly_feeds.values()))
        .groupBy("feed", "header_line")
        .count()
        .select(
            "feed",
            "count",
            explode(array_distinct(_clean_names())).alias("column_name"),
        )
    )
    guaranteed_column_df = records.sparkSession.range(1).select(
        lit(GUARANTEED_ORDER_COLUMN).alias("column_name")
    )
    in_week1 = col("week1_records") > 0
    in_week2 = col("week2_records") > 0
    alignment_action = (
        when(in_week1 & in_week2, "kept")
        .when(in_week2 | (col("column_name") == GUARANTEED_ORDER_COLUMN), "null_filled")
        .otherwise("dropped")
    )
    return (
        union_all([column_counts, guaranteed_column_df])
        .groupBy("column_name")
        .agg(
            *[
                sum_or_zero(when(col("feed") == feed, col("count"))).alias(name)
                for name, feed in weekly_feeds.items()
            ]
        )
        .withColumn("treatment", alignment_action)
    )


def _raw_names() -> Column:
    return split_fields(col("header_line"))


def _clean_names() -> Column:
    return transform(_raw_names(), clean_name)
