"""Catalog views that expose stored tables to SQL users and reporting tools."""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from stockweave.sources.files import NULL_PARTITION

if TYPE_CHECKING:
    from stockweave.sources.tables import Table


def replace_view(database: str, name: str, table: Table) -> None:
    """Atomically create or replace the view ``database.name`` over the currently published version of ``table``.

    The database is created if it does not exist.
    """
    table.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {_build_view_sql(table)}"
    )


def is_in_memory_catalog(spark: SparkSession) -> bool:
    """Return whether the current catalog stores its metadata only in memory."""
    in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    return in_memory and spark.catalog.currentCatalog() == "spark_catalog"


def _build_view_sql(table: Table) -> str:
    """Build a UNION ALL with one SELECT per active write directory, excluding overwritten partitions."""
    dtypes = dict(table.read([] if table.partition_by else None).dtypes)

    def build_select(available_cols: list[str]) -> str:
        exprs = {
            name: _quote_identifier(name) if name in available_cols else "NULL"
            for name in dtypes
        }
        return "SELECT " + ", ".join(
            f"CAST({exprs[name]} AS {dtypes[name]}) AS {_quote_identifier(name)}"
            for name in dtypes
        )

    partitions_by_dir = defaultdict(list)
    for folder in table.folders():
        write_dir = folder.rpartition("/")[0] if table.partition_by else folder
        partitions_by_dir[write_dir].append(f"'{folder.rpartition('=')[2]}'")

    queries = []
    for write_dir, partition_values in partitions_by_dir.items():
        query = f"{build_select(_get_write_columns(table.spark, write_dir))} FROM parquet.{_quote_identifier(write_dir)}"
        if table.partition_by:
            partition_expr = f"coalesce(CAST({_quote_identifier(table.partition_by[0])} AS STRING), '{NULL_PARTITION}')"
            query += f" WHERE {partition_expr} IN ({', '.join(partition_values)})"
        queries.append(query)
    return " UNION ALL ".join(queries) or f"{build_select([])} WHERE false"


@lru_cache(maxsize=100_000)
def _get_write_columns(spark: SparkSession, write: str) -> list[str]:
    """Return the column names of a write directory.

    Write directories are immutable, so the result is cached and a stream reads each schema only once.
    """
    return spark.read.parquet(write).columns


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
