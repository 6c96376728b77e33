"""Detect and remove evaluation benchmark passages in training documents.

Each task splits its documents into shards, builds an FM-index of each shard's words, and searches
it for every window of every benchmark item. The corpus is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from stockweave.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
)
from stockweave.llm.fm_index import FmIndex
from stockweave.llm.task_files import side_input
from stockweave.llm.texts import (
    Texts,
    Tokens,
    annotate,
    byte_class,
    iter_chunks,
    group_by_text,
    to_struct_array,
)

SHARD_BYTES = 4 * 1024**2

_WORD_BYTE_CLASS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_OUTPUT_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hit_spans array<struct<start: long, end: long>>, clean_text string"
)
# In a shard's index, 1 is the document separator and word ids start at 2.
_SEPARATOR, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: float = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the passages that match items (``item_id``, ``text``) in ``benchmark``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    ``window`` consecutive words of an item, or the whole item if shorter. Adds or replaces these columns:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window;
    * ``item_ids``: the distinct ids of the matching items, as sorted strings;
    * ``hit_spans``: ``start`` and ``end`` (code points, exclusive) of each run of matched words;
    * ``clean_text``: the text with those spans removed;
    * ``contaminated``: whether at least one word, and at least ``max_percent`` of all words, matched.

    Null text is treated as empty in both tables. Items with a null id still match but are not listed.
    Rows are processed independently, so their ids may be null or duplicated.
    """
    read_items = side_input(
        benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    )
    annotated = annotate(
        docs,
        lambda shard: _search_shard(shard, read_items, window),
        _OUTPUT_SCHEMA,
        chunk_bytes=shard_bytes,
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= max_percent * col("n_words")
    )
    return annotated.withColumns(
        {"clean_text": coalesce("clean_text", "text"), "contaminated": is_contaminated}
    )


def _words(texts: Texts) -> tuple[Tokens, pa.Array]:
    tokens = texts.tokens(_WORD_BYTE_CLASS)
    word_bytes = texts.data.lower().translate(
        None, bytes(value for value in range(256) if not _WORD_BYTE_CLASS[value])
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_bounds(tokens.ends - tokens.starts)),
        pa.py_buffer(word_bytes),
    ]
    return tokens, pa.Array.from_buffers(pa.large_binary(), len(tokens.starts), buffers)


def _search_shard(
    shard: Texts, read_items: Callable[[], Iterable[pa.RecordBatch]], window: int
) -> tuple:
    tokens, words = _words(shard)
    encoded = words.dictionary_encode()
    doc_of_word = segment_ids(tokens.bounds)
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, tokens.bounds[1:], _SEPARATOR
        )
    )
    doc_starts = tokens.bounds + np.arange(len(shard) + 1)

    # Difference array: matches starting minus matches ending at each word.
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    item_ids = [set() for _ in range(len(shard))]
    for batch, item_texts in iter_chunks(read_items()):
        window_items, window_phrases, phrases = _find_matching_windows(
            index, encoded.dictionary, item_texts, window
        )
        first_rows, n_occurrences, lengths = phrases
        match_phrases = segment_ids(lengths_to_bounds(n_occurrences))
        positions = index.locate(concat_ranges(first_rows, n_occurrences))
        match_docs = np.searchsorted(doc_starts, positions, side="right") - 1
        np.add.at(coverage_deltas, positions - match_docs, 1)
        np.add.at(coverage_deltas, positions - match_docs + lengths[match_phrases], -1)

        ids = batch["item_id"].to_pylist()
        for item_idx, doc_idx in _distinct_pairs(
            window_items, window_phrases, match_phrases, match_docs
        ):
            item_ids[doc_idx].add(ids[item_idx])

    is_hit = np.cumsum(coverage_deltas[:-1]) > 0
    bounds = run_bounds(np.where(is_hit, doc_of_word, -1))
    starts = bounds[:-1][is_hit[bounds[:-1]]]
    ends = bounds[1:][is_hit[bounds[:-1]]]
    match_docs = doc_of_word[starts]
    spans = to_struct_array(
        start=shard.positions(match_docs, tokens.starts[starts]),
        end=shard.positions(match_docs, tokens.ends[ends - 1]),
    )
    spans = group_by_text(len(shard), match_docs, spans)
    return (
        np.diff(tokens.bounds),
        np.bincount(doc_of_word[is_hit], minlength=len(shard)),
        [sorted(ids - {None}) for ids in item_ids],
        spans,
        [
            _remove_spans(shard.strings[n].as_py(), doc_spans) if doc_spans else None
            for n, doc_spans in enumerate(spans.to_pylist())
        ],
    )


def _find_matching_windows(
    index: FmIndex, vocabulary: pa.Array, items: Texts, window: int
) -> tuple[np.ndarray, ...]:
    """Return the item and phrase index of each matching window, plus each phrase's first row, count and length."""
    tokens, words = _words(items)
    symbols = (
        pc.add(pc.index_in(words, vocabulary), _FIRST_WORD).fill_null(0).to_numpy()
    )
    n_words = np.diff(tokens.bounds)
    n_windows = np.maximum(n_words - window + 1, n_words > 0)
    window_items = segment_ids(lengths_to_bounds(n_windows))
    lengths = np.minimum(n_words, window)[window_items]

    first_rows, counts = index.search(
        symbols, concat_ranges(tokens.bounds[:-1], n_windows), lengths
    )
    phrases, window_phrases = np.unique(
        np.stack([first_rows, counts, lengths])[:, counts > 0],
        axis=1,
        return_inverse=True,
    )
    return window_items[counts > 0], window_phrases, phrases


def _distinct_pairs(
    window_items: np.ndarray,
    window_phrases: np.ndarray,
    match_phrases: np.ndarray,
    match_docs: np.ndarray,
) -> Iterable:
    """Return the distinct (item, document) pairs that share a phrase."""
    match_phrases, match_docs = np.divmod(
        np.unique(match_phrases << 32 | match_docs), 2**32
    )
    starts = np.searchsorted(match_phrases, window_phrases)
    n_docs = np.searchsorted(match_phrases, window_phrases, side="right") - starts
    pairs = np.unique(
        np.repeat(window_items, n_docs) << 32
        | match_docs[concat_ranges(starts, n_docs)]
    )
    return (divmod(pair, 2**32) for pair in pairs.tolist())


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    offsets = [
        0,
        *[offset for span in spans for offset in (span["start"], span["end"])],
        len(text),
    ]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
