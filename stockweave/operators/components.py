"""Compute connected components for many independent graphs, each with a modest number of nodes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

_ROWS_PER_BATCH = 10_000


def connected_components(
    edges: DataFrame, graph: str, ends: tuple[str, str]
) -> DataFrame:
    """Return one row per graph and ``node``, with its ``component`` (smallest node id) and its size, ``n_nodes``.

    ``graph`` is the graph id column and ``ends`` are the two endpoint columns; none may be null.
    Edges are deduplicated and partitioned by graph. Each task streams its edges through union-find,
    keeping only the current graph's nodes in memory. A path of any length therefore takes a single
    pass, whereas label propagation would need one shuffle per hop.
    """
    node_type = edges.schema[ends[0]].dataType
    schema = (
        StructType([edges.schema[graph]])
        .add("node", node_type)
        .add("component", node_type)
        .add("n_nodes", LongType())
    )
    arrow_schema = to_arrow_schema(schema)

    def find_components(graph_edges: Iterable[tuple]) -> dict:
        parent: dict = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for _, src, dst in graph_edges:
            smaller_root, larger_root = sorted((find_root(src), find_root(dst)))
            parent[larger_root] = smaller_root
        return {node: find_root(node) for node in parent}

    def iter_labelled_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for graph_id, graph_edges in groupby(rows, key=itemgetter(0)):
            components = find_components(graph_edges)
            sizes = Counter(components.values())
            yield from (
                (graph_id, node, component, sizes[component])
                for node, component in components.items()
            )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = iter_labelled_nodes(batches)
        while chunk := list(islice(nodes, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    partitioned_edges = (
        edges.select(graph, *ends)
        .distinct()
        .repartition(graph)
        .sortWithinPartitions(graph)
    )
    return partitioned_edges.mapInArrow(label_partition, schema)
