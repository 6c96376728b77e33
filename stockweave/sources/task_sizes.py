"""Limit task sizes so that per-task memory does not grow with the input.

An order line takes about 7 bytes in Parquet and a stock count 3, but either takes about 100 in a sort or
a hash table. At Spark's default 128 MB of file input or 64 MB of shuffle data per task, that adds up to gigabytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_BYTES_SETTING = "spark.stockweave.maxBytesPerTask"
DEFAULT_TASK_BYTES = "16m"

_READ_SETTING = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32


def parse_byte_size(size: str) -> int:
    """Convert a Spark size string such as ``16m`` to a number of bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap each task's file input at ``spark.stockweave.maxBytesPerTask`` and shuffle input at half that.

    A task that writes only a few partitions uses concurrent file writers instead of sorting its rows.
    Lower existing limits are preserved. Session config is shared across threads, so enter this before starting any.
    """
    conf = spark.conf
    overrides = _task_size_overrides(spark)
    original_conf = {name: conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def bounded_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark`` and the :func:`bounded_tasks` limits applied permanently."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | _task_size_overrides(spark)).items():
        # Non-modifiable Spark settings are application-wide; file system settings may differ by session.
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session


def _task_size_overrides(spark: SparkSession) -> dict[str, int]:
    conf = spark.conf
    max_bytes = parse_byte_size(conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES))
    limits = {_READ_SETTING: max_bytes, _SHUFFLE_SETTING: max_bytes // 2}
    overrides = {
        name: limit
        for name, limit in limits.items()
        if parse_byte_size(conf.get(name)) > limit
    }
    if not int(conf.get(_OPEN_FILES_SETTING)):
        overrides[_OPEN_FILES_SETTING] = _OPEN_FILES
    return overrides
