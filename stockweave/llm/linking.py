"""Exact clustering of similar items within candidate neighbourhoods, without materialising all pairs.

A small neighbourhood is a single tile: one task compares its members and returns a spanning forest.
A large one is split into small blocks, and the first pass only compares adjacent blocks in a ring,
which connects a cluster of near-duplicates at linear cost. Any missing edge has an endpoint outside
the largest component, so only those outliers need further comparisons. If there are many, they are
first compared with one block of that component. The rest are compared with every block of the
neighbourhood.

This works well for dense neighbourhoods, where most members are candidates for each other. Sparse
ones formed by transitive chaining are first split by :func:`split_large_neighbourhoods`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockweave.llm.arrays import run_bounds
from stockweave.llm.components import LINK_SCHEMA, connected_components, with_component
from stockweave.llm.texts import map_batches
from stockweave.llm.workspace import Workspace
from stockweave.operators.joins import lookup

BLOCK_ROWS_SETTING = "spark.stockweave.llm.rowsPerBlock"
DEFAULT_BLOCK_ROWS = 500
BLOCK_BYTES = 2 * 1024**2

# Labels a tile's payloads so that two share a label if and only if they are in the same connected component.
Grouper = Callable[[list[bytes]], Sequence[int]]
# Takes the payloads of multiple tiles and the tile boundaries. Labels are row indices, never shared between tiles.
BatchGrouper = Callable[[pa.Array, np.ndarray], np.ndarray]

# Rows per ring block as a fraction of a full block, and the minimum number of blocks in a ring.
_RING_SHARE, _SHORTEST_RING = 1 / 32, 6
_ROWS_PER_BATCH = 10_000
# Minimum fraction of a neighbourhood's members that a bucket must contain to be part of its core.
_CORE_SHARE = 1 / 4


def split_large_neighbourhoods(
    members: DataFrame, buckets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Split neighbourhoods larger than one block by bucket, returning ``node`` and ``neighbourhood``.

    Each node belongs to one neighbourhood in ``members`` and can only link to nodes that share a ``bucket``
    with it. Members of a neighbourhood's largest buckets stay together as its core, so a cluster of
    near-duplicates is shuffled once. Every bucket with members outside the core becomes its own neighbourhood.
    The number of comparisons therefore scales with bucket size, not with the union of overlapping buckets.
    """
    members = workspace.store(members.select("node", "neighbourhood"))
    bucket_keys = ["neighbourhood", "bucket"]
    sizes = members.groupBy("neighbourhood").agg(count("*").alias("n_members"))
    large = workspace.store(
        sizes.filter(col("n_members") > _get_rows_per_block(members))
    )
    if large.isEmpty():
        return members

    bucketed = workspace.store(
        lookup(members, large, ["neighbourhood"], "inner").join(buckets, "node")
    )
    shared_buckets = (
        bucketed.groupBy(*bucket_keys, "n_members").count().filter("count > 1")
    )
    core_buckets = shared_buckets.filter(
        col("count") >= _CORE_SHARE * col("n_members")
    ).select(*bucket_keys)
    core = workspace.store(
        lookup(bucketed, core_buckets, bucket_keys, "left_semi")
        .select(*members.columns)
        .distinct()
    )
    outer_buckets = (
        bucketed.join(core, "node", "left_anti")
        .select(*bucket_keys)
        .distinct()
        .join(shared_buckets, bucket_keys, "left_semi")
    )
    periphery = lookup(bucketed, outer_buckets, bucket_keys, "left_semi").select(
        "node", xxhash64(*bucket_keys).alias("neighbourhood")
    )
    return workspace.store(
        core.union(periphery).unionByName(
            lookup(members, large, ["neighbourhood"], "left_anti")
        )
    )


def find_linked_components(
    members: DataFrame,
    group: Grouper | BatchGrouper,
    workspace: Workspace,
    scale: int = 1,
    batched: bool = False,
) -> DataFrame:
    """Compute :func:`connected_components` over all edges between members of the same neighbourhood.

    ``members`` has the columns ``node``, ``neighbourhood`` and ``payload``, the binary value that ``group`` compares.
    A node may belong to several neighbourhoods. Members are replicated once per block they are compared with, so
    if payloads are small and ``group`` handles large inputs well, use ``scale`` to multiply the rows per block.
    If ``batched`` is set, ``group`` receives multiple tiles per call, and a node must always have the same payload.
    """
    members = workspace.store(members.select("node", "neighbourhood", "payload"))
    forest_fn = partial(_spanning_forests if batched else _spanning_forest, group)
    build_forests = partial(
        _per_tile, compute=forest_fn, columns=LINK_SCHEMA, batched=batched
    )
    build_grid = partial(_build_tile_grid, workspace=workspace, scale=scale)
    ring_sizes = _count_blocks(members, "n_blocks", scale * _RING_SHARE)
    large = workspace.store(ring_sizes.filter(f"n_blocks >= {_SHORTEST_RING}"))
    if large.isEmpty():
        return connected_components(
            build_forests(_explode_tiles(members, array(lit(0)))), workspace
        )

    n_blocks = col("n_blocks")
    block_id = _block_id("n_blocks")
    ring_tiles = when(n_blocks.isNull(), array(lit(0))).otherwise(
        array(block_id, (block_id + 1) % n_blocks)
    )
    members = lookup(members, large, ["neighbourhood"])
    components = connected_components(
        build_forests(_explode_tiles(members, ring_tiles)), workspace
    )

    ring_members = workspace.store(members.dropna(subset="n_blocks"))
    largest_component, outliers = _split_by_largest_component(
        ring_members, components, workspace
    )
    if outliers.count() > _get_rows_per_block(members):
        block_counts = workspace.store(_count_blocks(largest_component, "n_hubs"))
        hubs = lookup(largest_component, block_counts, ["neighbourhood"]).filter(
            _block_id("n_hubs") == 0
        )
        components = connected_components(
            components.union(build_forests(build_grid(outliers, hubs))), workspace
        )
        _, outliers = _split_by_largest_component(ring_members, components, workspace)
    if outliers.isEmpty():
        return components
    return connected_components(
        components.union(build_forests(build_grid(outliers, ring_members))), workspace
    )


def sum_neighbour_weights(
    members: DataFrame,
    adjacency_fn: Callable[[list[bytes]], np.ndarray],
    workspace: Workspace,
) -> DataFrame:
    """For each ``node``, sum the ``weight`` of the members linked to it within its neighbourhood.

    ``adjacency_fn`` returns the payloads' adjacency matrix. Unlike clustering, this compares every pair of blocks.
    """

    def sum_tile_weights(tile: list[tuple]) -> Iterator[tuple[int, int]]:
        nodes, payloads, weights = zip(*tile)
        totals = (adjacency_fn(list(payloads)) @ np.array(weights)).tolist()
        return (
            (node, total)
            for node, weight, total in zip(nodes, weights, totals)
            if not weight
        )

    members = workspace.store(
        members.select("node", "neighbourhood", "payload", "weight")
    )
    tiles = _build_tile_grid(
        members.withColumn("weight", lit(0)), members, workspace, "weight"
    )
    return (
        _per_tile(tiles, sum_tile_weights, "node long, weight long")
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"))
    )


def _get_rows_per_block(members: DataFrame) -> int:
    return int(
        members.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )


def _count_blocks(members: DataFrame, name: str, row_scale: float = 1) -> DataFrame:
    by_rows = ceil(count("*") / max(_get_rows_per_block(members) * row_scale, 2))
    by_bytes = least(ceil(F.sum(length("payload")) / BLOCK_BYTES), count("*"))
    return members.groupBy("neighbourhood").agg(greatest(by_rows, by_bytes).alias(name))


def _block_id(n_blocks: str) -> Column:
    return pmod(xxhash64(lit(n_blocks), "node"), col(n_blocks))


def _explode_tiles(members: DataFrame, tiles: Column, *further: str) -> DataFrame:
    return members.select(
        "neighbourhood", explode(tiles).alias("tile"), "node", "payload", *further
    )


def _split_by_largest_component(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split members into those in their neighbourhood's largest component and the rest."""
    labelled = with_component(members, "node", components, "component")
    join_keys = ["neighbourhood", "component"]
    sizes = labelled.groupBy(*join_keys).count()
    largest = sizes.groupBy("neighbourhood").agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    largest = workspace.store(largest)
    return lookup(labelled, largest, join_keys, "left_semi"), workspace.store(
        lookup(labelled, largest, join_keys, "left_anti")
    )


def _build_tile_grid(
    left: DataFrame,
    right: DataFrame,
    workspace: Workspace,
    *further: str,
    scale: int = 1,
) -> DataFrame:
    """Build one tile for each pair of ``left`` and ``right`` blocks in the same neighbourhood."""
    heights = _count_blocks(left, "height", scale)
    widths = _count_blocks(right, "width", scale)
    shapes = workspace.store(heights.join(widths, "neighbourhood"))
    left, right = (
        lookup(side, shapes, ["neighbourhood"], "inner") for side in (left, right)
    )
    height, width = col("height"), col("width")
    row_tiles = sequence(
        _block_id("height") * width, (_block_id("height") + 1) * width - 1
    )
    column_tiles = sequence(_block_id("width"), height * width - 1, width)
    return _explode_tiles(left, row_tiles, *further).union(
        _explode_tiles(right, column_tiles, *further)
    )


def _spanning_forest(
    group: Grouper, tile: list[tuple[int, bytes]]
) -> Iterator[tuple[int, int]]:
    nodes, payloads = zip(*tile)
    min_node_by_label = {}
    for node, label in zip(nodes, group(list(payloads))):
        if min_node_by_label.setdefault(label, node) != node:
            yield node, min_node_by_label[label]


def _spanning_forests(
    group: BatchGrouper, tiles: pa.Table
) -> Iterator[tuple[int, int]]:
    tile_ids = _tile_numbers(tiles)
    nodes = tiles["node"].to_numpy()
    order = np.lexsort([nodes, tile_ids])
    order = order[
        np.append(True, (np.diff(tile_ids) != 0) | (np.diff(nodes[order]) != 0))
    ]
    nodes = nodes[order]
    labels = group(
        tiles["payload"].take(order).combine_chunks(), run_bounds(tile_ids[order])
    )
    min_node_by_label = np.full(len(nodes), nodes.max())
    np.minimum.at(min_node_by_label, labels, nodes)
    has_parent = nodes != min_node_by_label[labels]
    return zip(
        nodes[has_parent].tolist(), min_node_by_label[labels[has_parent]].tolist()
    )


def _tile_numbers(tiles: pa.Table) -> np.ndarray:
    neighbourhood, tile = (tiles[name].to_numpy() for name in ("neighbourhood", "tile"))
    return np.append(0, np.cumsum((np.diff(neighbourhood) != 0) | (np.diff(tile) != 0)))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows on tile boundaries, buffering each batch's last tile in case it continues in the next batch."""
    buffered = []
    for batch in filter(len, batches):
        tiles = pa.Table.from_batches([*buffered, batch])
        if last_tile_start := run_bounds(_tile_numbers(tiles))[-2]:
            yield tiles.slice(0, last_tile_start)
        buffered = tiles.slice(last_tile_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return (
        sorted({row[2:] for row in tile}) for _, tile in groupby(rows, itemgetter(0, 1))
    )


def _per_tile(
    tiles: DataFrame,
    compute: Callable[..., Iterable[tuple]],
    columns: str,
    batched: bool = False,
) -> DataFrame:
    """Apply ``compute`` to each tile's distinct rows or, if ``batched`` is set, to Arrow tables of complete tiles."""
    column_names = StructType.fromDDL(columns).names

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inputs = _rebatch_by_tile(batches) if batched else _iter_tiles(batches)
        results = (result for tile_rows in inputs for result in compute(tile_rows))
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*output_rows)), column_names)

    partitioned = tiles.repartition("neighbourhood", "tile").sortWithinPartitions(
        "neighbourhood", "tile"
    )
    return map_batches(partitioned, process_partition, columns)
