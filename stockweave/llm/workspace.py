"""Materialize intermediate tables in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, lit, octet_length

from stockweave.functions.numeric import zero_if_null
from stockweave.operators.joins import split_by_prefilter
from stockweave.sources.scratch import new_scratch_path

BROADCAST_SETTING = "spark.stockweave.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024**2

# Bytes that Spark uses per row, per field and per numeric element of an array or struct.
_WORD_BYTES = 8
_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_INPUT_BYTES_PER_FILE = 2 * 1024**2


class Workspace:
    """A new scratch directory for Parquet tables, which are much smaller than checkpoints."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = new_scratch_path(spark)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and truncate its lineage. Retried tasks must produce the same rows."""
        return self.write(_coalesce_if_small(df))

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet with one file per task and read it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release_shuffles(self) -> None:
        """Trigger a JVM garbage collection so that Spark can delete the shuffle files of materialized tables.

        Spark only cleans them up after a garbage collection, which by default can be up to 30 minutes later.
        """
        self.spark._jvm.System.gc()


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a workspace and delete it when the context exits."""
    workspace = Workspace(spark)
    try:
        yield workspace
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(workspace.path)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` outside any temporary workspace so that the caller can read it later."""
    return Workspace(df.sparkSession).write(df)


def fits_corpus_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` allows broadcasting it to avoid shuffling the corpus."""
    sizes = [lit(_WORD_BYTES * (len(df.columns) + 1)).cast("long")]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            sizes.append(zero_if_null(octet_length(name)))
        elif dtype.startswith("array"):
            sizes.append(_WORD_BYTES * (zero_if_null(array_size(name)) + 2))
        elif dtype.startswith("struct"):
            sizes.append(lit(_WORD_BYTES * (len(df.schema[name].dataType) + 1)))
    return (df.agg(F.sum(sum(sizes))).first()[0] or 0) <= _broadcast_limit(
        df.sparkSession
    )


def with_corpus_join_hint(findings: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized ``findings`` if they fit the broadcast limit for corpus joins."""
    return broadcast(findings) if fits_corpus_broadcast(findings) else findings


def join_findings(
    corpus: DataFrame,
    findings: DataFrame,
    join_key: str,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``join_fn(corpus, findings)`` while shuffling as little of the corpus as possible.

    ``join_fn`` must process each row independently and require null-safe equality on ``join_key``.
    The materialized findings are broadcast if they fit. Otherwise a Bloom filter of their keys is
    broadcast and only the corpus rows that pass it are shuffled. The whole corpus is shuffled only
    if the filter is also too large.
    """
    if fits_corpus_broadcast(findings):
        return join_fn(corpus, broadcast(findings))
    candidates, unmatched = split_by_prefilter(
        corpus, findings.select(join_key), _broadcast_limit(corpus.sparkSession)
    )
    # Re-alias the columns so that their expression IDs differ from those used to build the filter.
    findings, empty_findings = (
        df.toDF(*df.columns) for df in (findings, findings.limit(0))
    )
    return join_fn(candidates, findings).union(join_fn(unmatched, empty_findings))


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _coalesce_if_small(df: DataFrame) -> DataFrame:
    """Repartition small inputs to avoid writing many small files when AQE partition coalescing is disabled."""
    conf = df.sparkSession.conf
    if all(conf.get(name).lower() == "true" for name in _COALESCE_SETTINGS):
        return df
    inputs = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size()))
    n_files = 1 + n_bytes // _INPUT_BYTES_PER_FILE
    return (
        df.repartition(n_files)
        if 2 * n_files < int(conf.get("spark.sql.shuffle.partitions"))
        else df
    )
