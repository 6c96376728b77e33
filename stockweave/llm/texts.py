"""Text processing within a Spark task: size-bounded chunking and vectorised tokenisation of each chunk."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from stockweave.llm.arrays import lengths_to_bounds, run_bounds, hash_slices

# Intermediate arrays use tens of bytes per byte of text, so the chunk size bounds task memory.
CHUNK_BYTES = 1024**2

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 1024**2


def byte_class(*patterns: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping each byte to the 1-based index of its first matching pattern, or 0."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.fullmatch(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class Tokens(NamedTuple):
    """Byte ranges of the tokens in a chunk. The tokens of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts:
    """A chunk of texts in one UTF-8 buffer, each followed by a line feed. Nulls are treated as empty strings."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.string()).fill_null("")
        self.bounds = lengths_to_bounds(pc.binary_length(self.strings).to_numpy() + 1)

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def data(self) -> bytes:
        """The concatenated buffer, built lazily on first access."""
        return b"\n".join([*self.strings.cast(pa.binary()).to_pylist(), b""])

    def classes(self, table: bytes) -> np.ndarray:
        """Look up the class of each byte in ``table``."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def tokens(self, table: bytes) -> Tokens:
        """Tokenise into maximal runs of bytes with the same nonzero class. ``table`` must map line feeds to 0."""
        classes = self.classes(table)
        edges = run_bounds(classes)
        if max(table) == 1:
            # With a single class, tokens and separators alternate, and the buffer ends with a separator.
            first = 0 if classes[:1].any() else 1
            starts = edges[first:-1:2].copy()
            ends = edges[first + 1 :: 2].copy()
        else:
            token_runs = np.flatnonzero(classes[edges[:-1]])
            starts = edges[token_runs]
            ends = edges[token_runs + 1]
        return Tokens(starts, ends, np.searchsorted(starts, self.bounds))

    def caseless_hashes(self, tokens: Tokens) -> np.ndarray:
        """Return a 64-bit hash of each token after ASCII lowercasing."""
        return hash_slices(self.data.lower(), tokens.starts, tokens.ends)

    def positions(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the buffer to code point positions within the texts at ``text_indices``."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        starts = self.bounds[text_indices]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )


def map_batches(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on large rows, setting the session's Arrow batch byte limit if none is configured.

    By default a text batch can reach 64 MB, and the JVM and Python each hold several off-heap copies of it.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return rows.mapInArrow(function, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield chunks of consecutive rows with about ``n_bytes`` of ``text`` each. A text is never split."""
    for batch in batches:
        offsets = lengths_to_bounds(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        edges = run_bounds(offsets[:-1] // n_bytes)
        for start, end in zip(edges, edges[1:]):
            chunk = batch.slice(start, end - start)
            yield chunk, Texts(chunk["text"])


def annotate(
    docs: DataFrame,
    compute: Callable[[Texts], Sequence],
    columns: str,
    keep_text: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the ``columns`` that ``compute`` derives from the texts in ``docs``, without a shuffle.

    Existing columns with the same name as a new column are replaced.
    """
    added_schema = StructType.fromDDL(columns)
    dropped_names = {name.lower() for name in added_schema.names} | (
        set() if keep_text else {"text"}
    )
    # Positional aliases avoid problems with dotted or duplicate column names.
    passthrough = {
        f"column_{i}": field
        for i, field in enumerate(docs.schema)
        if field.name.lower() not in dropped_names
    }
    input_df = docs.select("*", col("text").cast("string"))
    input_df = input_df.toDF(
        *[f"column_{i}" for i in range(len(docs.columns))], "text"
    ).select(*passthrough, "text")
    schema = StructType(
        [StructField(alias, field.dataType) for alias, field in passthrough.items()]
        + added_schema.fields
    )
    added_types = to_arrow_schema(added_schema).types

    def annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_chunks(batches, chunk_bytes):
            results = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(compute(texts), added_types)
            ]
            yield pa.record_batch(chunk.columns[:-1] + results, schema.names)

    return map_batches(input_df, annotate_batches, schema).toDF(
        *[field.name for field in passthrough.values()], *added_schema.names
    )


def group_by_text(n_texts: int, text_indices: np.ndarray, values) -> pa.ListArray:
    """Group ``values`` into one list per text. They must already be sorted by ``text_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32), values
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length columns into a single struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
