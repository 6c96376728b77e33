"""Helpers to create, union and deduplicate DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_rows(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(columns)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding a ``table_name`` column that identifies each row's table."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``; null is treated as a regular key value.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed key
    shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
