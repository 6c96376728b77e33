"""Language identification that labels the spans of mixed-language text.

Each word's candidate languages are those that use its script. The word is scored against each
candidate by its character n-grams, and Viterbi decoding with a language-switch penalty turns
those scores into spans.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockweave.llm.arrays import (
    GOLDEN_GAMMA,
    is_segment_start,
    segment_ids,
    run_bounds,
    segment_sums,
    top_bits,
)
from stockweave.llm.fitting import aggregate_count_tables
from stockweave.llm.texts import (
    CHUNK_BYTES,
    Texts,
    annotate,
    iter_chunks,
    group_by_text,
    to_struct_array,
)
from stockweave.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

# First and last code points of the Unicode blocks of each script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}

_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_N_SCRIPTS = _OTHER_SCRIPT + 1
# All letters are in the first four Unicode planes.
_N_CODE_POINTS = 0x40000
_MIN_SCRIPT_SHARE = 0.05
_NGRAM_HASH_BITS = 16
_MAX_NGRAM_SIZE = 4
# Maximum per-word penalty, in nats, for a candidate language and for a language that uses another script.
_WORD_LIMIT, _WRONG_SCRIPT = 6.0, 1000.0
_WORDS_PER_BATCH = 8192

_OUTPUT_SCHEMA = "lang_pred string, lang_score double, lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model trained by :func:`fit_languages`.

    Attributes:
        languages: language labels, in descending order of training word count.
        gram_scores: log probability of each hashed n-gram (row) in each language (column).
        written_in: whether each script (row) is used by each language (column).
    """

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    written_in: np.ndarray


def fit_languages(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model on the script and n-gram counts of every ``text`` with a non-null ``lang``.

    Only languages with at least one word are included. Each uses 0.5 MB per task, so more than
    ``max_languages`` distinct labels raises ``ValueError``.
    """
    labelled_docs = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna(subset="lang")
    if labelled_docs.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"the documents have more than {max_languages} different language labels"
        )
    script_table = _build_script_table()

    def count_features(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        count_tables = defaultdict(
            lambda: np.zeros(_N_SCRIPTS + 2**_NGRAM_HASH_BITS, np.int64)
        )
        for rows, _ in iter_chunks(batches):
            for lang in rows["lang"].unique():
                words = _Words(
                    rows["text"].filter(pc.equal(rows["lang"], lang)).drop_null(),
                    script_table,
                )
                table = count_tables[lang.as_py()]
                np.add.at(table, words.scripts, 1)
                for ngrams, _ in words.grams():
                    np.add.at(table[_N_SCRIPTS:], np.concatenate(ngrams), 1)
        return count_tables

    count_tables = {
        lang: table
        for lang, table in aggregate_count_tables(labelled_docs, count_features).items()
        if table.any()
    }
    languages = sorted(
        count_tables, key=lambda lang: (-count_tables[lang][:_N_SCRIPTS].sum(), lang)
    )
    counts = (
        np.array([count_tables[lang] for lang in languages], np.float64)
        .reshape(-1, _N_SCRIPTS + 2**_NGRAM_HASH_BITS)
        .T
    )
    script_shares, ngram_probs = (
        feature_counts / feature_counts.sum(axis=0)
        for feature_counts in np.split(counts, [_N_SCRIPTS])
    )
    # Smooth towards the mean across languages to avoid favouring those with little training data.
    smoothed_probs = (
        ngram_probs
        + 0.02 * ngram_probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
        + 1e-7
    )
    log_probs = np.ascontiguousarray(np.log(smoothed_probs), np.float32)
    return LanguageModel(
        tuple(languages), log_probs, script_shares >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add language predictions to ``docs``, using the full ``text`` and no other column.

    Adds or replaces these columns:

    * ``lang_spans``: ``start``, ``end`` (code points, exclusive) and ``lang`` of each single-language span;
    * ``lang_pred``: the language whose spans contain the most letters, with ties broken by model order;
    * ``lang_score``: that language's share of the letters, times the probability that they are in that language.

    Null text and text without letters get ``und`` with score 0 and no spans, as does all text if the
    model has no languages. Text in an unknown script gets the model's first language with score 0.
    Rows are processed independently, so ids may be null or duplicated.
    """
    script_table = _build_script_table()
    n_languages = len(model.languages)
    chunk_bytes = CHUNK_BYTES * 8 // max(n_languages, 8)
    return annotate(
        docs,
        lambda texts: _identify_batch(texts, model, script_table, switch_penalty),
        _OUTPUT_SCHEMA,
        True,
        chunk_bytes,
    )


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with 0 for anything but letters and combining marks."""
    table = np.strings.isalpha(
        np.arange(_N_CODE_POINTS, dtype=np.uint32).view("U1")
    ) * np.uint8(_OTHER_SCRIPT)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        code_points = (
            code_point
            for first, last in blocks
            for code_point in range(first, last + 1)
        )
        table[
            [
                code_point
                for code_point in code_points
                if unicodedata.category(chr(code_point))[0] in "LM"
            ]
        ] = script_id
    return table


class _Words:
    """Words (runs of same-script letters) in a batch of texts, stored as concatenated lowercase code points."""

    def __init__(self, strings: pa.Array, script_table: np.ndarray):
        joined = "\n".join([*pc.utf8_lower(strings).to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        scripts = script_table.take(code_points, mode="clip")
        script_bounds = run_bounds(scripts)
        word_runs = np.flatnonzero(scripts[script_bounds[:-1]])

        self.letters = code_points * (scripts > 0)
        self.starts = script_bounds[word_runs]
        self.ends = script_bounds[word_runs + 1]
        self.scripts = scripts[script_bounds[word_runs]]
        self.origins = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(strings).to_numpy() + 1)]
        )
        self.bounds = np.searchsorted(self.starts, self.origins)

    def grams(self) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """For each batch of words, yield the hashed n-grams of each size and the offsets that delimit the words.

        An n-gram ends at every letter and at the end of every word, and never extends into the previous word.
        """
        for batch_start in range(0, len(self.starts), _WORDS_PER_BATCH):
            starts = self.starts[batch_start : batch_start + _WORDS_PER_BATCH]
            ends = self.ends[batch_start : batch_start + _WORDS_PER_BATCH]
            letters = self.letters[starts[0] : ends[-1] + 1]
            continues_word = np.roll(letters, 1) > 0
            continues_word[starts - starts[0]] = False
            positions = np.flatnonzero(continues_word[:-1] | (letters[:-1] > 0))
            positions = (
                positions if letters[-1] else np.append(positions, len(letters) - 1)
            )
            letters = letters[positions].astype(np.uint64)
            continues_word = continues_word[positions]

            ngrams, hashes = [], np.zeros_like(letters)
            for context_length in range(_MAX_NGRAM_SIZE):
                hashes = (
                    letters
                    + (context_length << 21)
                    + np.roll(hashes ^ (hashes >> 32), 1) * continues_word
                ) * GOLDEN_GAMMA
                ngrams.append(top_bits(hashes, _NGRAM_HASH_BITS))
            yield ngrams, np.append(np.flatnonzero(~continues_word), len(positions))


def _score_words(words: _Words, model: LanguageModel) -> np.ndarray:
    """Score each word (row) in each language (column), relative to the word's best candidate language."""
    batch_scores = [np.zeros((0, len(model.languages)), np.float32)]
    for ngrams, bounds in words.grams():
        batch_scores.append(
            segment_sums(
                sum(
                    model.gram_scores.take(hash_buckets, axis=0)
                    for hash_buckets in ngrams
                ),
                bounds,
            )
        )
    is_candidate = model.written_in[words.scripts]
    scores = np.where(
        is_candidate,
        np.concatenate(batch_scores) / _MAX_NGRAM_SIZE,
        np.finfo(np.float32).min,
    )
    relative_scores = np.maximum(
        scores - scores.max(axis=1, keepdims=True), -_WORD_LIMIT
    )
    return np.where(is_candidate, relative_scores, -_WRONG_SCRIPT)


def _identify_batch(
    texts: Texts, model: LanguageModel, script_table: np.ndarray, switch_penalty: float
) -> tuple:
    n_texts = len(texts)
    n_languages = len(model.languages)
    if not n_languages:
        return [UNDETERMINED] * n_texts, np.zeros(n_texts), [[]] * n_texts
    has_letter = pc.match_substring_regex(texts.strings, r"\pL")
    words = _Words(pc.if_else(has_letter, texts.strings, ""), script_table)
    text_indices = segment_ids(words.bounds)
    scores = _score_words(words, model)
    labels = viterbi_decode(
        scores,
        switch_penalty * (np.eye(n_languages) - 1),
        is_segment_start(words.bounds),
    )

    lengths = words.ends - words.starts
    text_lang_keys = text_indices * n_languages + labels
    matches_script = model.written_in[words.scripts, labels]
    letter_counts = np.bincount(
        text_lang_keys, lengths * matches_script, n_texts * n_languages
    ).reshape(n_texts, n_languages)
    predictions = letter_counts.argmax(axis=1)
    text_scores = segment_sums(
        scores.astype(np.float64)
        * (matches_script & (labels == predictions[text_indices]))[:, None],
        words.bounds,
    )
    likelihoods = np.exp(text_scores - text_scores.max(axis=1, keepdims=True))
    letter_share = letter_counts.max(axis=1) / np.maximum(
        segment_sums(lengths, words.bounds), 1
    )

    span_bounds = run_bounds(text_lang_keys)
    first_words = span_bounds[:-1]
    last_words = span_bounds[1:] - 1
    languages = pa.array(model.languages)
    text_offsets = words.origins[text_indices[first_words]]
    spans = to_struct_array(
        start=words.starts[first_words] - text_offsets,
        end=words.ends[last_words] - text_offsets,
        lang=languages.take(labels[first_words]),
    )
    return (
        pc.if_else(
            np.diff(words.bounds) > 0, languages.take(predictions), UNDETERMINED
        ),
        letter_share
        * likelihoods[np.arange(n_texts), predictions]
        / likelihoods.sum(axis=1),
        group_by_text(n_texts, text_indices[first_words], spans),
    )
