"""User-defined models and reports, each written as a single Spark SQL query in a file."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from stockweave.plans.steps import step
from stockweave.sources.tables import Namespace


def build_sql_models(
    files: Sequence[Path], source: Namespace, target: Namespace
) -> None:
    """Run the SQL files in order and write each result to a table named after its file.

    Each query can reference the tables in ``source`` and the results of earlier files as temporary views.
    """
    for name in {*source.exported(), *source.published()}:
        source.read(name).createOrReplaceTempView(name)
    for file in files:
        with step(file.name):
            df = source.spark.sql(file.read_text(encoding="utf-8"))
            target.replace(file.stem, df).createOrReplaceTempView(file.stem)
