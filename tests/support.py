"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from stockweave.operators.hot_keys import ROW_LIMIT_SETTING
from stockweave.sources.schemas import INPUT_SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Simulate large data: treat every key as hot and disable auto-broadcast and partition coalescing.
HUGE_DATA_CONF = {**NO_BROADCAST_CONF, **NO_COALESCE_CONF, ROW_LIMIT_SETTING: "1"}

_PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}
_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def build_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the named input table's schema.

    Dates, timestamps and decimals may be given as strings. Short rows are padded with nulls.
    """
    schema = INPUT_SCHEMAS[table_name]

    def parse_value(field, value):
        return (
            _PARSERS_BY_TYPE.get(type(field.dataType), str)(value)
            if isinstance(value, str)
            else value
        )

    records = [
        {field.name: parse_value(field, value) for field, value in zip(schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame for an input table. See :func:`build_arrow_table` for the row format."""
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in {*INPUT_SCHEMAS, *tables}:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Floats only break ties, since they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of ``df`` (all by default) as tuples in a deterministic order."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir``.

    Return the columns as (name, Spark type name) pairs, along with the result rows.
    """
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        schema_rows = conn.sql(f"DESCRIBE {query}").fetchall()
        columns = [
            (name, _DUCKDB_TO_SPARK_TYPES.get(sql_type, sql_type.lower()))
            for name, sql_type, *_ in schema_rows
        ]
        return columns, conn.sql(query).fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 relative tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, query)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(df.collect(), rows)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
