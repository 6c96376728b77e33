"""Apply the CSV feeds' name normalization and schema alignment to DataFrames from Parquet, JDBC, etc."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stockweave.functions.text import NAME_SEPARATORS
from stockweave.ingest.headers import GUARANTEED_ORDER_COLUMN
from stockweave.operators.rows import union_all


def clean_columns(df: DataFrame) -> DataFrame:
    """Normalize column names, raising ``ValueError`` if this produces duplicates."""
    names = [
        re.sub(NAME_SEPARATORS, "_", name.lower()).strip("_") for name in df.columns
    ]
    if duplicates := [name for name, n in Counter(names).items() if n > 1]:
        raise ValueError(
            f"several columns would be called {', '.join(map(repr, duplicates))}"
        )
    return df.toDF(*names)


def align_and_union(
    old_df: DataFrame,
    new_df: DataFrame,
    required_columns: Sequence[str] = (GUARANTEED_ORDER_COLUMN,),
) -> DataFrame:
    """Union both DataFrames, keeping the columns of ``new_df`` plus ``required_columns``.

    Other columns in ``old_df`` are dropped, and columns it lacks are filled with null.
    Required columns missing from both inputs are added as null string columns.
    """
    combined = union_all([new_df, old_df])
    missing_columns = {
        name: lit(None).cast("string")
        for name in required_columns
        if name not in combined.columns
    }
    return combined.withColumns(missing_columns).select(
        *dict.fromkeys([*new_df.columns, *required_columns])
    )
