"""Modelling job that rebuilds the five live tables of the star schema from the staging tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stockweave.models.star import LIVE_MODELS, Model
from stockweave.operators.rows import union_with_table_name
from stockweave.plans.steps import step
from stockweave.quality.keys import summarize_keys
from stockweave.sources.tables import Namespace
from stockweave.sources.task_sizes import bounded_tasks

log = logging.getLogger(__name__)


def build_star(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime,
    resume: bool = False,
    models: Sequence[Model] = LIVE_MODELS,
) -> DataFrame:
    """Write ``models`` concurrently, publish them in order until the first failure, and validate their keys.

    Each table is published with the signature of its input. With ``resume``, tables whose input
    signature is unchanged are skipped.

    Returns the stored ``key_report``. Key violations are logged, but do not fail the job.
    """
    staging = Namespace(spark, source)
    live = Namespace.create(spark, target)

    def write_model(model: Model) -> Callable[[], None]:
        table = live.table(model.name)
        source_signature = staging.signature(model.source)
        if resume and table.progress().get("built_from") == source_signature:
            return lambda: log.info("%s was finished by an earlier attempt", model.name)
        return table.prepare(
            model.build(staging.read(model.source), run_time),
            {"built_from": source_signature},
        )

    with bounded_tasks(spark), ThreadPoolExecutor(len(models)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_model), model)
            for model in models
        ]
        for model, future in zip(models, futures):
            with step(model.name):
                publish = future.result()
                publish()

    with step("key_report"):
        summaries = union_with_table_name(
            {
                model.name: summarize_keys(live.read(model.name), *model.key)
                for model in models
            }
        )
        report = live.replace("key_report", summaries)
    for row in report.collect():
        level = (
            logging.WARNING if row.n_null_keys or row.n_repeated_keys else logging.INFO
        )
        message = "%s: %d rows, %d without a key, %d repeated keys"
        log.log(
            level,
            message,
            row.table_name,
            row.n_rows,
            row.n_null_keys,
            row.n_repeated_keys,
        )
    return report
