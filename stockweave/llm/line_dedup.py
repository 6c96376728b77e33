"""Corpus-wide removal of exact and near-duplicate lines.

1. Normalise lines and remove exact duplicates, keeping the first occurrence.
2. Join lines on word n-gram signatures, of which any two similar lines share at least one. Filter out
   false positives by fingerprint before shuffling any text. Neither step misses a similar pair.
3. Verify the remaining candidates by edit similarity and keep one occurrence per connected component.

Normalised lines are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stockweave.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    concat_ranges,
    hash_integers,
    label_components_by_predicate,
    segment_sums,
    top_bits,
)
from stockweave.llm.collisions import SignatureGenerator, label_shared_signatures
from stockweave.llm.components import get_component_members, with_component
from stockweave.llm.edit_distance import are_similar
from stockweave.llm.edit_filters import (
    are_close_pairs,
    cluster_fingerprints,
    compute_fingerprints,
    compute_signatures,
)
from stockweave.llm.linking import find_linked_components, split_large_neighbourhoods
from stockweave.llm.texts import Texts, byte_class, iter_chunks, map_batches
from stockweave.llm.workspace import (
    Workspace,
    with_corpus_join_hint,
    stored,
    temporary_workspace,
    join_findings,
)
from stockweave.operators.joins import lookup, null_safe_lookup

# Non-ASCII punctuation and spaces are word separators. All other non-ASCII characters count as letters.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\PP]|[^\x00-\x7F\PZ]"
_IDEOGRAPH_PATTERN = r"\p{Han}"
# UTF-8 lead bytes of the characters matched above. Accented Latin and Cyrillic letters use other lead bytes.
_BOUNDARY_LEAD_BYTE_CLASS = byte_class(rb"[\xC2\xCD\xCE\xD5-\xFF]")
_WORD_BYTE_CLASS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
# Signature bits beyond those needed to index all signatures, so at most 1 in 256 collides by chance.
_SPARE_BITS = 8
_ALIASES_PER_LINE, _FEWEST_ALIASES = 16, 2**24
# Approximate number of fingerprints that use as much memory as one long line.
_FINGERPRINTS_PER_LINE = 100
# Tiles with at least this many fingerprints are worth clustering separately.
_LARGE_TILE_THRESHOLD = 128
# Task-local fingerprints are wider by this factor so that they can also distinguish long lines.
_FINGERPRINT_WIDTH_FACTOR = 4
_DOC_KEYS = ["doc_id", "text_hash"]
_LINE_SCHEMA = "doc_id long, text_hash long, line_no int, node long, n_words int, fingerprint binary"


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, n_blocks: int = 8
) -> DataFrame:
    """Deduplicate lines across ``docs``, keeping the first occurrence by ``doc_id`` and line number.

    Text is split on line feeds. Each line is normalised to lowercase words without punctuation, and
    each Han character is a word. Lines are linked if and only if their word sequences have an edit
    similarity of at least ``similarity``. Fingerprints have ``n_blocks`` 32-bit blocks. More blocks
    reduce comparisons between lines with hundreds of words, but do not change the result.

    Replaces ``text``, and adds or replaces ``n_lines`` (before removal) and ``removed_lines`` (zero-based
    line numbers). Lines without words are always kept. Null text stays null and has no lines; text with
    all lines removed becomes empty. Rows with a null id are ordered last, and rows with the same id and
    text are treated as one document and get the same result.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    with temporary_workspace(docs.sparkSession) as workspace:
        lines = workspace.store(
            map_batches(
                keyed_docs,
                lambda batches: _fingerprint_lines(batches, n_blocks),
                _LINE_SCHEMA,
            )
        )
        distinct_lines, exact_duplicates = _find_first_occurrences(lines, workspace)
        deduplicated_texts = join_findings(
            keyed_docs.drop("text_hash"), exact_duplicates, "doc_id", _remove_lines
        ).select("text")
        buckets = _build_buckets(
            deduplicated_texts, distinct_lines, similarity, workspace
        )
        workspace.release_shuffles()
        candidates = workspace.store(
            _find_candidates(distinct_lines, buckets, similarity, workspace)
        )
        workspace.release_shuffles()
        members = _with_texts(candidates, keyed_docs, workspace)
        cluster_lines = partial(
            _cluster_similar_lines, n_blocks=n_blocks, similarity=similarity
        )
        components = find_linked_components(
            members, cluster_lines, workspace, batched=True
        )

        line_numbers = sort_array(
            array_distinct(flatten(collect_list("numbers")))
        ).alias("numbers")
        removals = stored(
            exact_duplicates.union(_find_near_duplicate_lines(candidates, components))
            .groupBy(*_DOC_KEYS)
            .agg(line_numbers)
        )
        workspace.release_shuffles()
    return join_findings(docs, removals, "doc_id", _remove_lines)


def _normalised(strings: pa.Array) -> pa.Array:
    """Normalise ``strings`` so that all uppercase letters and word separators are ASCII. Line feeds are preserved."""
    is_non_ascii = pc.invert(pc.string_is_ascii(strings))
    lowercased = Texts(pc.utf8_lower(strings.filter(is_non_ascii)))
    may_have_boundary = pa.array(
        np.maximum.reduceat(
            lowercased.classes(_BOUNDARY_LEAD_BYTE_CLASS), lowercased.bounds[:-1]
        ).view(bool)
    )
    spaced = pc.replace_substring_regex(
        lowercased.strings.filter(may_have_boundary), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    spaced = pc.replace_substring_regex(spaced, _IDEOGRAPH_PATTERN, r" \0 ")
    return pc.replace_with_mask(
        strings,
        is_non_ascii,
        pc.replace_with_mask(lowercased.strings, may_have_boundary, spaced),
    )


class _TokenizedLines(NamedTuple):
    """Position, line hash (``node``), word hashes and word lengths for each line in a chunk that contains words."""

    row: np.ndarray
    line_no: np.ndarray
    node: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def _tokenize_lines(raw_texts: Texts) -> _TokenizedLines:
    texts = Texts(_normalised(raw_texts.strings))
    tokens = texts.tokens(_WORD_BYTE_CLASS)
    line_starts = np.append(
        0, np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n")) + 1
    )
    n_words = np.diff(np.searchsorted(tokens.starts, line_starts))
    line_indices = np.flatnonzero(n_words)
    row_indices = (
        np.searchsorted(texts.bounds, line_starts[line_indices], side="right") - 1
    )
    line_numbers = (
        line_indices - np.searchsorted(line_starts, texts.bounds)[row_indices]
    )

    word_hashes = texts.caseless_hashes(tokens)
    bounds = lengths_to_bounds(n_words[line_indices])
    line_hashes = segment_sums(
        hash_integers(
            word_hashes
            + concat_ranges(0, n_words[line_indices]).astype(np.uint64) * GOLDEN_GAMMA
        ),
        bounds,
    ).view(np.int64)
    return _TokenizedLines(
        row_indices,
        line_numbers.astype(np.int32),
        line_hashes,
        word_hashes,
        tokens.ends - tokens.starts,
        bounds,
    )


def _fingerprint_lines(
    batches: Iterable[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the position, hash (``node``), word count and fingerprint of each line that contains words."""
    for rows, texts in iter_chunks(batches):
        lines = _tokenize_lines(texts)
        if len(lines.node):
            n_words = np.diff(lines.bounds).astype(np.int32)
            fingerprints = compute_fingerprints(lines.words, lines.bounds, n_blocks)
            position_columns = [
                *rows.select(_DOC_KEYS).take(lines.row).columns,
                lines.line_no,
            ]
            fingerprints = pa.Array.from_buffers(
                pa.binary(fingerprints[0].nbytes),
                len(fingerprints),
                [None, pa.py_buffer(fingerprints)],
            )
            columns = [
                *position_columns,
                lines.node,
                n_words,
                fingerprints.cast(pa.binary()),
            ]
            yield pa.record_batch(
                columns, [*_DOC_KEYS, "line_no", "node", "n_words", "fingerprint"]
            )


def _find_first_occurrences(
    lines: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines with their ``first`` position, and the duplicate line ``numbers`` per document.

    Only hashes are shuffled to find repeated lines. Unique lines are their own first occurrence.
    """
    position = struct(col("doc_id").isNull().alias("lacks_id"), *_DOC_KEYS, "line_no")
    occurrences = lines.select(
        "node", "n_words", "fingerprint", position.alias("first")
    )
    repeated_nodes = workspace.store(
        lines.groupBy("node").count().filter("count > 1").select("node")
    )
    by_node = join_findings(
        occurrences,
        repeated_nodes,
        "node",
        partial(lookup, on=["node"], how="left_semi"),
    ).groupBy("node")
    first_occurrences = workspace.store(
        by_node.agg(*[F.min(name).alias(name) for name in occurrences.columns[1:]])
    )
    duplicates = _join_on_node(
        lines, first_occurrences.select("node", "first"), "inner"
    ).filter(position != col("first"))
    duplicates_by_doc = workspace.store(
        duplicates.groupBy(*_DOC_KEYS).agg(
            sort_array(collect_set("line_no")).alias("numbers")
        )
    )
    return (
        _join_on_node(occurrences, repeated_nodes, "left_anti").union(
            first_occurrences
        ),
        duplicates_by_doc,
    )


def _join_on_node(lines: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join on ``node``. Cheaper than :func:`lookup`; Spark still splits skewed keys unless a group-by on ``node`` follows."""
    return join_findings(
        lines, lookup_df, "node", lambda left, right: left.join(right, "node", how)
    )


class _Buckets(NamedTuple):
    """Mapping from ``alias`` to ``bucket``, where a line's alias is its ``node`` modulo ``n_aliases``."""

    rows: DataFrame
    n_aliases: int

    def of(self, lines: DataFrame) -> DataFrame:
        """Join ``lines`` to their buckets, returning one row per line and ``bucket``."""
        return (
            lines.withColumn("alias", pmod("node", lit(self.n_aliases)))
            .join(self.rows, "alias")
            .drop("alias")
        )


def _build_buckets(
    docs: DataFrame, distinct_lines: DataFrame, similarity: float, workspace: Workspace
) -> _Buckets:
    """Build buckets so that any two lines that share a signature also share a bucket.

    Signatures are shuffled with a short alias of their node, sorted to compress well. Lines with the
    same alias go into the same buckets, which adds a few false positives but no false negatives. The
    same applies to truncating signatures to the bit width required for their count.
    """
    n_lines, n_words = distinct_lines.agg(count("*"), F.sum("n_words")).first()
    n_aliases = max(_ALIASES_PER_LINE * n_lines, _FEWEST_ALIASES)
    n_unused_bits = max(64 - (n_words or 0).bit_length() - _SPARE_BITS, 0)

    def generate_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, texts in iter_chunks(batches):
            lines = _tokenize_lines(texts)
            line_indices, signatures = compute_signatures(
                lines.words, lines.lengths, lines.bounds, similarity
            )
            aliases = lines.node % n_aliases
            order = np.argsort(aliases[line_indices] << 24 | top_bits(signatures, 24))
            line_indices = line_indices[order]
            signatures = signatures[order]
            is_run_start = (np.diff(line_indices, prepend=-1) != 0) | (
                signatures != np.roll(signatures, 1)
            )
            yield aliases[line_indices[is_run_start]], signatures[
                is_run_start
            ] >> n_unused_bits

    workspace.release_shuffles()
    collisions = workspace.store(
        shared_signatures(docs, generate_signatures, n_words or 0)
    )
    workspace.release_shuffles()
    direct_buckets = collisions.filter("NOT scattered").select(
        explode(array("alias", "name")), "name"
    )
    scattered = collisions.filter("scattered")
    bucket_ids = workspace.store(
        scattered.groupBy("name").agg(F.min("alias").alias("bucket"))
    )
    merged_buckets = scattered.join(with_corpus_join_hint(bucket_ids), "name").select(
        "alias", "bucket"
    )
    return _Buckets(
        workspace.store(merged_buckets.union(direct_buckets).distinct()), n_aliases
    )


def shared_signatures(
    docs: DataFrame, sign: SignatureGenerator, n_signatures: int
) -> DataFrame:
    """Return the output of :func:`label_shared_signatures`, deduplicated to one row per ``alias`` and ``name``.

    Lines with a common passage share many signatures. Labelling each with its smallest alias merges most of them.
    """
    return (
        label_shared_signatures(docs, sign, n_signatures)
        .withColumnRenamed("node", "alias")
        .distinct()
    )


def _find_candidates(
    distinct_lines: DataFrame,
    buckets: _Buckets,
    similarity: float,
    workspace: Workspace,
) -> DataFrame:
    """Return the lines that pass the fingerprint filter, with one row per ``neighbourhood`` to verify them in."""
    fingerprints = distinct_lines.select("node", col("fingerprint").alias("payload"))
    members = buckets.of(fingerprints).withColumnRenamed("bucket", "neighbourhood")
    cluster_tiles = partial(_cluster_tile_fingerprints, similarity=similarity)
    fingerprint_matches = get_component_members(
        find_linked_components(
            members, cluster_tiles, workspace, _FINGERPRINTS_PER_LINE, batched=True
        ),
        "node",
    )
    neighbourhoods = split_large_neighbourhoods(
        fingerprint_matches, buckets.of(fingerprint_matches.select("node")), workspace
    )
    return _join_on_node(
        distinct_lines.select("node", "first"), neighbourhoods, "inner"
    )


def _cluster_tile_fingerprints(
    payloads: pa.Array, tiles: np.ndarray, similarity: float
) -> np.ndarray:
    """Label the connected components of similar fingerprints within each tile."""
    fingerprints = _stack_fingerprints(payloads)
    tile_sizes = np.diff(tiles)
    is_large = tile_sizes >= _LARGE_TILE_THRESHOLD
    ends = np.repeat(np.where(is_large, 0, tiles[1:]), tile_sizes)
    labels = label_components_by_predicate(
        ends, partial(are_close_pairs, fingerprints, similarity=similarity)
    )
    for start, end in zip(tiles[:-1][is_large], tiles[1:][is_large]):
        labels[start:end] = start + cluster_fingerprints(
            fingerprints[start:end], similarity
        )
    return labels


def _stack_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(fingerprints.to_numpy(zero_copy_only=False)), np.uint32
    ).reshape(len(fingerprints), -1)


def _with_texts(
    candidates: DataFrame, docs: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add the text of each candidate's first occurrence as ``payload``, extracting it before any lines are shuffled."""
    by_document = candidates.select("node", "neighbourhood", "first.*").groupBy(
        *_DOC_KEYS
    )
    candidate_lists = by_document.agg(
        collect_list(struct("node", "neighbourhood", "line_no")).alias("each")
    )
    lines_to_extract = workspace.store(
        candidate_lists.select(
            *_DOC_KEYS, "each.node", "each.neighbourhood", "each.line_no"
        )
    )
    matched_docs = join_findings(
        docs,
        lines_to_extract,
        "doc_id",
        partial(null_safe_lookup, on=_DOC_KEYS, how="inner"),
    )
    # Bind the split text to a lambda argument so that it is split once rather than once per extracted line.
    extracted_lines = transform(
        array(split("text", "\n")),
        lambda lines: transform("line_no", lambda n: lines[n]),
    )
    members = matched_docs.select(
        inline(
            arrays_zip("node", "neighbourhood", flatten(extracted_lines).alias("line"))
        )
    )
    return members.withColumn("payload", col("line").cast("binary"))


def _cluster_similar_lines(
    payloads: pa.Array, tiles: np.ndarray, n_blocks: int, similarity: float
) -> np.ndarray:
    """Label the connected components of similar lines within each tile, skipping pairs that are already connected."""
    lines = _tokenize_lines(Texts(payloads))
    fingerprints = compute_fingerprints(
        lines.words, lines.bounds, _FINGERPRINT_WIDTH_FACTOR * n_blocks
    )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = are_close_pairs(fingerprints, left, right, similarity)
        candidate_indices = np.flatnonzero(is_match)
        is_match[candidate_indices] = are_similar(
            lines.words,
            lines.bounds,
            left[candidate_indices],
            right[candidate_indices],
            similarity,
        )
        return is_match

    return label_components_by_predicate(
        np.repeat(tiles[1:], np.diff(tiles)), verify_pairs
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the document keys and line ``numbers`` of first occurrences that are not the earliest in their component."""
    clustered_lines = with_component(
        candidates.select("node", "first"), "node", components, "group"
    )
    representatives = clustered_lines.groupBy("group").agg(
        F.min("first").alias("keeper")
    )
    duplicates = lookup(clustered_lines, representatives, ["group"], "inner").filter(
        col("first") != col("keeper")
    )
    return duplicates.select("first.*").select(
        *_DOC_KEYS, array("line_no").alias("numbers")
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    join_condition = docs["doc_id"].eqNullSafe(removals["doc_id"]) & (
        xxhash64(docs["text"]) == removals["text_hash"]
    )
    line_numbers = coalesce(removals["numbers"], array())
    lines = split(docs["text"], "\n")
    remaining_lines = zip_with(
        lines,
        _positions_to_mask(removals["numbers"]),
        lambda line, removal_flag: when(removal_flag.isNull(), line),
    )
    output_columns = {
        "text": when(removals["numbers"].isNull(), docs["text"]).otherwise(
            array_join(remaining_lines, "\n")
        ),
        "n_lines": coalesce(array_size(lines), lit(0)),
        "removed_lines": line_numbers,
    }
    joined = docs.join(removals, join_condition, "left")
    return joined.withColumns(output_columns).drop(
        *[removals[name] for name in removals.columns]
    )


def _positions_to_mask(positions: Column) -> Column:
    """Build an array that is true at the sorted ``positions`` and null in between, in linear time."""

    def build_mask_segment(position: Column, index: Column) -> Column:
        gap = position - coalesce(get(positions, index - 1), lit(-1)) - 1
        return array_append(array_repeat(lit(None).cast("boolean"), gap), True)

    return flatten(transform(positions, build_mask_segment))
