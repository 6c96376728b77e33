"""Find the few duplicate signatures in a very large, mostly unique set.

A signature is an eight-byte hash, far smaller than Spark's per-row overhead. Signatures are therefore
shuffled in packets, one per sender and slice of the hash range. When there are so many slices that
packets would be nearly empty, the shuffle runs in several hops and repacks the signatures at each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from stockweave.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    run_bounds,
    hash_integers,
)
from stockweave.llm.texts import map_batches

FAN_OUT_SETTING = "spark.stockweave.llm.parcelsPerSender"
DEFAULT_FAN_OUT = 4096

# Limits each slice to about 8 MB; the number of slices scales with the input size.
SIGNATURES_PER_SLICE = 500_000
_MIN_SLICES_PER_TASK = 2
_OCCURRENCE_BYTES = 16

SignatureGenerator = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]

_PACKET_DDL = "slice long, repeats boolean, content binary"
_PACKET_ARROW_SCHEMA = pa.schema(
    {"slice": pa.int64(), "repeats": pa.bool_(), "content": pa.binary()}
)


class _ShuffleHop(NamedTuple):
    """Routes a signature to the range of ``span`` slices containing its final slice; the sender selects one."""

    n_slices: int
    span: int

    def slices(self, signatures: np.ndarray, sender: int) -> np.ndarray:
        range_ids = (hash_integers(signatures) >> 32) * (
            self.n_slices // self.span
        ) >> 32
        return (range_ids * self.span + sender % self.span).astype(
            np.min_scalar_type(self.n_slices)
        )


def shared_signatures(
    df: DataFrame, signature_fn: SignatureGenerator, n_signatures: int
) -> DataFrame:
    """Return ``node`` and ``signature`` for every occurrence of a signature that appears at least twice.

    ``signature_fn`` maps batches of ``df`` to arrays of nodes and their unsigned 64-bit signatures.
    ``n_signatures`` is the estimated total number of signatures.
    """
    by_slice = shuffle_signatures(df, signature_fn, n_signatures).groupBy(
        "slice", "repeats"
    )
    return by_slice.applyInArrow(
        lambda table: _extract_shared_signatures(table), "node long, signature long"
    )


def label_shared_signatures(
    df: DataFrame, signature_fn: SignatureGenerator, n_signatures: int
) -> DataFrame:
    """Return :func:`shared_signatures` as ``node`` and ``name``, so nodes sharing many signatures yield identical rows.

    ``name`` is the signature's minimum node, whose own occurrences are omitted unless it is the only node.
    A signature that may span several slices is flagged ``scattered``, keeps all occurrences, and is its own ``name``.
    """
    by_slice = shuffle_signatures(df, signature_fn, n_signatures).groupBy(
        "slice", "repeats"
    )
    return by_slice.applyInArrow(
        lambda table: _label_by_min_node(table),
        "node long, name long, scattered boolean",
    )


def shuffle_signatures(
    df: DataFrame, signature_fn: SignatureGenerator, n_signatures: int
) -> DataFrame:
    """Pack the signatures of ``df`` into ``content`` payloads, routing equal signatures to the same ``slice``.

    Each sender forwards a signature at most twice. Further occurrences are known duplicates, so they are flagged
    as ``repeats`` and can go to any slice. A slice has a bounded number of senders, so hot keys cannot cause skew.
    """
    conf = df.sparkSession.conf
    min_slices = _MIN_SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    n_slices = max(min_slices, math.ceil(n_signatures / SIGNATURES_PER_SLICE))
    first_hop, *remaining_hops = _plan_hops(
        n_slices, max(int(conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT))), 2)
    )

    def emit_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, signatures in signature_fn(batches):
            if len(nodes):
                yield _build_packets(
                    nodes,
                    signatures,
                    first_hop,
                    xxhash.xxh32_intdigest(signatures.view(np.int64) ^ nodes),
                )

    packets = map_batches(df, emit_packets, _PACKET_DDL)
    for hop in remaining_hops:
        packets = _relay_packets(packets, hop)
    return packets


def _plan_hops(n_slices: int, fan_out: int) -> list[_ShuffleHop]:
    """Plan the fewest hops of equal fan-out needed to reach at least ``n_slices`` slices."""
    n_hops = next(n for n in count(1) if fan_out**n >= n_slices)
    hop_fan_out = next(n for n in count(1) if n**n_hops >= n_slices)
    return [
        _ShuffleHop(hop_fan_out**n_hops, hop_fan_out**n_remaining)
        for n_remaining in reversed(range(n_hops))
    ]


def _relay_packets(packets: DataFrame, hop: _ShuffleHop) -> DataFrame:
    def repack(received: pa.Table) -> pa.Table:
        if received["repeats"][0].as_py():
            return received
        nodes, signatures = _decode_packets(received)
        # Packet order is nondeterministic, so sort to ensure a retried task forwards the same occurrences.
        order = np.argsort(nodes)
        sender = received["slice"][0].as_py()
        return pa.Table.from_batches(
            [
                _build_packets(
                    nodes[order], signatures[order].view(np.uint64), hop, sender
                )
            ]
        )

    return packets.groupBy("slice", "repeats").applyInArrow(
        lambda table: repack(table), _PACKET_DDL
    )


def _build_packets(
    nodes: np.ndarray, signatures: np.ndarray, hop: _ShuffleHop, sender: int
) -> pa.RecordBatch:
    # Use a stable sort so a retried task selects the same occurrences.
    candidates = _find_frequent_candidates(signatures)
    candidates = candidates[np.argsort(signatures[candidates], kind="stable")]
    is_repeat = np.zeros(len(signatures), bool)
    is_repeat[candidates[2:]] = (
        signatures[candidates[2:]] == signatures[candidates[:-2]]
    )
    packets = []
    if n_repeats := np.count_nonzero(is_repeat):
        packets.append(
            (
                sender,
                True,
                *_encode_payloads(
                    nodes[is_repeat],
                    signatures[is_repeat],
                    lengths_to_bounds([n_repeats]),
                ),
            )
        )

    slices = hop.slices(signatures, sender)
    order = np.argsort(slices, kind="stable")
    order = order[~is_repeat[order]]
    bounds = run_bounds(slices[order])
    payloads = _encode_payloads(nodes[order], signatures[order], bounds)
    packets += zip(slices[order[bounds[:-1]]].tolist(), repeat(False), payloads)
    return pa.record_batch(list(zip(*packets)), schema=_PACKET_ARROW_SCHEMA)


def _find_frequent_candidates(values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all values that occur more than twice, possibly with a few false positives."""
    sorted_values = np.sort(values)
    bitmap = np.zeros(2 ** len(values).bit_length(), bool)
    bitmap[
        sorted_values[2:][sorted_values[2:] == sorted_values[:-2]].view(np.int64)
        & len(bitmap) - 1
    ] = True
    return np.flatnonzero(bitmap[values.view(np.int64) & len(bitmap) - 1])


def _encode_payloads(
    nodes: np.ndarray, signatures: np.ndarray, bounds: np.ndarray
) -> list[bytes]:
    """Delta-encode the nodes and split all values into byte planes so unused bytes compress well in the shuffle."""
    values = np.stack([signatures.view(np.int64), np.diff(nodes, prepend=0)])
    values[1, bounds[:-1]] = nodes[bounds[:-1]]
    byte_planes = values.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1)
    return [
        byte_planes[:, :, start:end].copy().tobytes()
        for start, end in pairwise(bounds.tolist())
    ]


def _decode_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = [
        np.frombuffer(payload, np.uint8).reshape(2, 8, -1)
        for payload in packets["content"].to_pylist()
    ]
    byte_planes = np.concatenate(parts, axis=2)
    sizes = [part.shape[2] for part in parts]
    signatures, deltas = (
        np.stack([byte_planes[:, n] for n in range(8)], axis=2)
        .view(np.int64)
        .reshape(2, -1)
    )
    prefix_sums = lengths_to_bounds(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[lengths_to_bounds(sizes)[:-1]], sizes),
        signatures,
    )


def _extract_shared_signatures(packets: pa.Table) -> pa.Table:
    nodes, signatures = _decode_packets(packets)
    shared = (
        slice(None)
        if packets["repeats"][0].as_py()
        else _find_duplicate_indices(signatures)
    )
    return pa.table({"node": nodes[shared], "signature": signatures[shared]})


def _label_by_min_node(packets: pa.Table) -> pa.Table:
    nodes, signatures = _decode_packets(packets)
    if packets["repeats"][0].as_py():
        return pa.table(
            {"node": nodes, "name": signatures, "scattered": np.ones(len(nodes), bool)}
        )
    shared = _find_duplicate_indices(signatures)
    sizes = pc.binary_length(packets["content"]).to_numpy() // _OCCURRENCE_BYTES
    nodes = nodes[shared]
    signatures = signatures[shared]
    packet_ids = segment_ids(lengths_to_bounds(sizes))[shared]
    bounds = run_bounds(signatures)
    run_ids = segment_ids(bounds)
    min_nodes = np.minimum.reduceat(nodes, bounds[:-1])
    # A sender that routed repeats of a signature elsewhere also wrote that signature twice to one packet.
    run_packet_keys = np.sort(run_ids * len(packets) + packet_ids)
    is_scattered = np.isin(
        run_ids, run_packet_keys[1:][np.diff(run_packet_keys) == 0] // len(packets)
    )
    labelled = pa.table(
        {
            "node": nodes,
            "name": np.where(is_scattered, signatures, min_nodes[run_ids]),
            "scattered": is_scattered,
        }
    )
    has_single_node = min_nodes == np.maximum.reduceat(nodes, bounds[:-1])
    return labelled.filter(
        is_scattered | has_single_node[run_ids] | (nodes != min_nodes[run_ids])
    )


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once, grouped by value."""
    order = np.argsort(values)
    counts = np.diff(run_bounds(values[order]))
    return order[np.repeat(counts > 1, counts)]
