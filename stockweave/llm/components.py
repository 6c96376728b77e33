"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from stockweave.llm.arrays import label_components
from stockweave.llm.workspace import Workspace
from stockweave.operators.joins import lookup

LINK_SCHEMA = "node long, parent long"
LINKS_PER_TASK_SETTING = "spark.stockweave.llm.linksPerTask"
DEFAULT_LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``node`` with its component's root (minimum node) as ``parent``. Roots have no row of their own.

    In each iteration, tasks contract their links to star graphs, then every node is relinked to its
    grandparent. Path lengths shrink geometrically, and no step collects all children of a node.
    """
    links_per_task = int(
        links.sparkSession.conf.get(LINKS_PER_TASK_SETTING, str(DEFAULT_LINKS_PER_TASK))
    )
    while True:
        links = workspace.store(links)
        n_links = links.count()
        if not n_links:
            return links
        coalesced = links.coalesce(math.ceil(n_links / links_per_task))
        stars = workspace.store(
            coalesced.mapInArrow(
                lambda batches: _reduce_to_stars(batches, links_per_task), LINK_SCHEMA
            )
        )
        if n_links <= links_per_task:
            return stars
        if _are_disjoint(stars):
            return workspace.store(stars.distinct())
        links = _compress_paths(stars)


def with_component(
    df: DataFrame, node_col: str, stars: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` to ``df``, holding the minimum node connected to ``node_col`` in ``stars``."""
    parents = stars.select(col("node").alias(node_col), col("parent").alias(output_col))
    return lookup(df, parents, [node_col]).withColumn(
        output_col, coalesce(output_col, node_col)
    )


def get_component_members(stars: DataFrame, node_col: str) -> DataFrame:
    """Return every node of ``stars``, including roots, as ``node_col`` with its root as ``neighbourhood``."""
    return stars.union(
        stars.select("parent").distinct().select("parent", "parent")
    ).toDF(node_col, "neighbourhood")


def _reduce_to_stars(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= limit:
            yield _contract_links(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield _contract_links(buffer)


def _contract_links(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[name].to_numpy() for name in ("node", "parent") for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)


def _are_disjoint(stars: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    assignments = stars.union(stars.select("parent", "parent"))
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("disputed")
    )
    return conflict_flags.filter("disputed").isEmpty()


def _compress_paths(stars: DataFrame) -> DataFrame:
    """Relink each node to its grandparent via its minimum parent, and link its other parents to that parent."""
    min_parents = stars.groupBy("node").agg(F.min("parent").alias("smallest"))
    paths = lookup(
        lookup(stars, min_parents, ["node"]),
        min_parents.toDF("parent", "grandparent"),
        ["parent"],
    )
    source_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("smallest")
    )
    return paths.select(
        source_node.alias("node"), coalesce("grandparent", "parent").alias("parent")
    ).distinct()
