"""Detection of hot keys: keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

ROW_LIMIT_SETTING = "spark.stockweave.maxRowsPerKey"
DEFAULT_ROW_LIMIT = 250_000


def get_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task may sort; larger keys are split across tasks."""
    return int(spark.conf.get(ROW_LIMIT_SETTING, str(DEFAULT_ROW_LIMIT)))


def find_keys_above_limit(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the distinct values of ``keys`` that occur in more than ``max_rows`` rows."""
    return df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the row count of any key exceeds :func:`get_row_limit`."""
    return not find_keys_above_limit(df, keys, get_row_limit(df.sparkSession)).isEmpty()
