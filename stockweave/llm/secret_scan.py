"""Detect credentials in text with regex patterns, plus a conditional random field (CRF) for those they miss.

The CRF assigns each token a BIO tag (beginning of, inside or outside a secret). Its features are
the token's shape, the surrounding words and the file type.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from stockweave.llm.arrays import (
    GOLDEN_GAMMA,
    is_segment_start,
    segment_ids,
    concat_ranges,
    run_bounds,
    hash_slices,
    top_bits,
)
from stockweave.llm.crf import Crf, fit_crf
from stockweave.llm.texts import Texts, Tokens, annotate, byte_class

# Maps each secret kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

Span = tuple[str, int, int]

_OUTSIDE, _BEGIN, _INSIDE = _TAGS = range(3)
_FEATURE_BITS = 20
_TOKEN_CLASSES = byte_class(
    rb"[0-9A-Za-z_+/\x80-\xFF-]",
    rb"[\"'`]",
    rb"=",
    rb":",
    rb"[.,;]",
    rb"[^\x20\x09-\x0D]",
)
_CHARACTER_KINDS = (
    rb"[a-f]",
    rb"[g-z]",
    rb"[A-F]",
    rb"[G-Z]",
    rb"[0-9]",
    rb"[_-]",
    rb"[+/]",
    rb"[\x80-\xFF]",
)
_KIND_BITS = bytes(1 << kind >> 1 for kind in byte_class(*_CHARACTER_KINDS))
_CASE_OR_DIGIT = byte_class(rb"[A-Z]", rb"[0-9]")
_LENGTH_BUCKET_BOUNDS = (2, 3, 5, 7, 9, 12, 16, 20, 24, 32, 36, 37, 48)
_LINE_FEED = byte_class(rb"\n")
# Markers for files that contain private key blocks, config settings, structured data or URLs.
_FILE_MARKER_PATTERNS = (
    "PRIVATE KEY-----",
    r"(?m)^(export )?[\w.-]+ ?[:=]",
    r'" *: *"',
    "://",
)


def fit_secret_tagger(
    examples: DataFrame, max_examples: int = 10_000, max_chars: int = 1000
) -> Crf:
    """Train the CRF on texts whose secrets are labelled in ``spans`` by ``start`` and ``end``.

    Uses at most ``max_examples`` examples and skips those longer than ``max_chars`` characters, so pass
    lines or paragraphs. Null spans mean no secrets. With no examples, the model tags nothing.
    """
    eligible_df = examples.filter(length("text") <= max_chars).select("text", "spans")
    sample = eligible_df.orderBy(xxhash64("text"), "text").limit(max_examples).toArrow()
    texts = Texts(sample["text"].combine_chunks())
    tokens = texts.tokens(_TOKEN_CLASSES)
    starts, ends = (
        texts.positions(segment_ids(tokens.bounds), offsets) for offsets in tokens[:2]
    )

    tags = np.full(len(starts), _OUTSIDE)
    for first, end, spans in zip(
        tokens.bounds, tokens.bounds[1:], sample["spans"].to_pylist()
    ):
        for span in spans or ():
            covered = first + np.flatnonzero(
                (ends[first:end] > span["start"]) & (starts[first:end] < span["end"])
            )
            tags[covered], tags[covered[:1]] = _INSIDE, _BEGIN
    features = np.column_stack(
        [feature.astype(np.int32) for feature in _extract_features(texts, tokens)]
    )
    return fit_crf(features, tags, tokens.bounds, 2**_FEATURE_BITS, len(_TAGS))


def find_secrets(
    docs: DataFrame, tagger: Crf, whole_matches: bool = False
) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in the full text.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then in :data:`KINDS` order.
    Every :data:`PATTERNS` match is included; a tagger span is added unless a pattern match covers it.
    Null and empty texts have no secrets. Rows are processed independently, so ids may be null or duplicated.
    An assignment's span covers its value, or with ``whole_matches`` runs from the name to the end of the value.
    """

    def scan_chunk(texts: Texts) -> list[list[list[dict]]]:
        may_match = pc.match_substring_regex(
            texts.strings, "|".join(f"(?:{regex})" for regex, _ in PATTERNS.values())
        )
        spans_by_text = [
            (
                find_pattern_spans(text.as_py(), whole_matches)
                if is_candidate.as_py()
                else []
            )
            for text, is_candidate in zip(texts.strings, may_match)
        ]
        for text_idx, span in _predict_spans(texts, tagger):
            spans_by_text[text_idx].append(span)
        return [[list(_drop_covered_spans(spans)) for spans in spans_by_text]]

    return annotate(
        docs, scan_chunk, "secrets array<struct<kind: string, start: long, end: long>>"
    )


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return (kind, start, end) for each pattern's leftmost, non-overlapping matches that meet its minimum length."""
    return [
        (kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]


def _drop_covered_spans(spans: list[Span]) -> Iterator[dict]:
    max_end = 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind != TAGGED or end > max_end:
            max_end = max(max_end, end)
            yield {"kind": kind, "start": start, "end": end}


def _predict_spans(texts: Texts, tagger: Crf) -> Iterator[tuple[int, Span]]:
    tokens = texts.tokens(_TOKEN_CLASSES)
    tags = tagger.decode(_extract_features(texts, tokens), tokens.bounds)
    is_secret = tags != _OUTSIDE
    edges = run_bounds(
        np.cumsum((tags == _BEGIN) | is_segment_start(tokens.bounds)) * is_secret
    )
    first = edges[:-1][is_secret[edges[:-1]]]
    last = edges[1:][is_secret[edges[:-1]]] - 1
    text_indices = np.searchsorted(tokens.bounds, first, side="right") - 1
    starts = texts.positions(text_indices, tokens.starts[first])
    ends = texts.positions(text_indices, tokens.ends[last])
    return (
        (idx, (TAGGED, start, end))
        for idx, start, end in zip(text_indices, starts.tolist(), ends.tolist())
    )


def _extract_features(texts: Texts, tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield one array per feature template, containing the hashed feature of every token."""
    starts, ends, bounds = tokens
    n_before = concat_ranges(0, np.diff(bounds))
    n_after = np.repeat(np.diff(bounds), np.diff(bounds)) - n_before - 1

    def shift(offset: int, values: np.ndarray) -> np.ndarray:
        return np.roll(values, -offset) * (
            n_before >= -offset if offset < 0 else n_after >= offset
        )

    shape, transition_rate = _compute_token_shapes(texts, tokens)
    on_new_line = (
        np.diff(
            np.searchsorted(np.flatnonzero(texts.classes(_LINE_FEED)), starts),
            prepend=-1,
        )
        > 0
    )
    gap = np.where(on_new_line, 0, 1 + (starts > np.roll(ends, 1))).astype(np.uint64)
    spacing = gap * 3 + shift(1, gap)
    # Suffixes identify names such as DB_PASSWORD and adminToken; prefixes identify provider-issued keys.
    suffix = hash_slices(texts.data.lower(), np.maximum(ends - 5, starts), ends)
    prefix = hash_slices(texts.data, starts, np.minimum(starts + 4, ends)) * (
        ends - starts >= 16
    )
    markers = [
        pc.match_substring_regex(texts.strings, regex).to_numpy(zero_copy_only=False)
        for regex in _FILE_MARKER_PATTERNS
    ]
    file_type = np.repeat(np.packbits(markers, axis=0)[0], np.diff(bounds))
    # Punctuation sets no character class bits, so use its hash instead of its shape.
    token_type = np.where(shape >> 4 == 0, suffix, shape)

    def iter_templates() -> Iterator[np.ndarray]:
        yield from (
            spacing,
            shape >> 4,
            shape << 4 | transition_rate,
            token_type << 4 | spacing,
            token_type << 8 | file_type,
            prefix,
        )
        yield from (shift(offset, suffix) for offset in (-4, -3, -2, -1, 1))
        yield from (
            shift(offset, token_type << 4 | spacing) for offset in (-2, -1, 1, 2)
        )

    for template_idx, values in enumerate(iter_templates()):
        yield top_bits(
            (values ^ np.uint64(template_idx << 56)) * GOLDEN_GAMMA, _FEATURE_BITS
        )


def _compute_token_shapes(
    texts: Texts, tokens: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's shape (character class bitmask and length bucket) and its case/digit transition rate."""
    lengths = tokens.ends - tokens.starts
    offsets = np.column_stack(tokens[:2]).ravel()
    class_mask = np.bitwise_or.reduceat(texts.classes(_KIND_BITS), offsets)[::2].astype(
        np.int64
    )
    edges = run_bounds(texts.classes(_CASE_OR_DIGIT))
    n_transitions = np.searchsorted(edges, tokens.ends) - np.searchsorted(
        edges, tokens.starts, side="right"
    )
    shape = class_mask << 4 | np.searchsorted(
        _LENGTH_BUCKET_BOUNDS, lengths, side="right"
    )
    return shape.view(np.uint64), (6 * n_transitions // lengths).view(np.uint64)
