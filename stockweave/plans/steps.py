"""Named job steps that add context to logs and errors."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from stockweave.sources.task_sizes import bounded_tasks

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class StepFailed(RuntimeError):
    """Raised when the job step named ``step`` fails; the original error is chained as the cause."""

    def __init__(self, step: str):
        super().__init__(f"stopped at {step}")
        self.step = step


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the duration of the enclosed block, or raise :class:`StepFailed` with ``name`` if it fails."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        raise StepFailed(name) from error
    log.info("%s finished in %.1f s", name, time.monotonic() - start_time)


def run_concurrently(
    spark: SparkSession, names: Collection[str], func: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``func`` for each name as concurrent steps, so that small steps do not leave the cluster idle.

    All steps run to completion; if any fail, the first failure in the order of ``names`` is raised.
    """

    def run_step(name: str) -> Result:
        with step(name):
            return func(name)

    with bounded_tasks(spark), ThreadPoolExecutor(len(names)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
