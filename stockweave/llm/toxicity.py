"""Toxicity scoring with a weighted lexicon, matched against normalised text by an Aho-Corasick automaton."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    lit,
    split,
    sqrt,
    when,
)

from stockweave.llm.fitting import descend, sample_labelled_docs, sigmoid, smooth_labels
from stockweave.llm.folding import fold_text, generate_spelling_variants
from stockweave.llm.texts import Texts, annotate
from stockweave.llm.workspace import Workspace, temporary_workspace

STEM_WILDCARD = "*"

# Added to every text's word count so that one match in a very short text does not give an extreme density.
_SMOOTHING_WORDS = 50
_STEM_LENGTHS = range(3, 11)
# A term's minimum toxic-to-clean frequency ratio, and the z-score of the lower confidence bound that must meet it.
_MIN_ENRICHMENT, _STANDARD_ERRORS = 4.0, 2.5
_MIN_TOXIC_TEXTS, _MIN_CLEAN_TEXTS = 2, 3
# Votes are scaled to integers so that their sum does not depend on aggregation order across tasks.
_VOTE_SCALE = 1000


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exceptions and the logistic coefficients that map match density to a probability.

    Attributes:
        terms: words or phrases with their weights. A trailing ``*`` makes the term a prefix match.
        exceptions: allowlisted phrases. Matches inside them are ignored.
        bias: the log odds of a text with no matches.
        slope: the log-odds coefficient for the square root of the matched weight per hundred words.
    """

    terms: Mapping[str, float]
    exceptions: Collection[str] = ()
    bias: float = -4.0
    slope: float = 4.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace the ``toxicity_score`` (0 to 1) and ``toxic_terms`` (sorted matched terms) columns.

    If several terms start at the same word, only the highest-weighted counts. Null and empty texts score as
    having no matches. Each row is scored on its text alone, so ids may be null or duplicated.
    """
    matcher = _Matcher(lexicon)

    def score_chunk(texts: Texts) -> tuple:
        folded_texts = fold_text(texts.strings)
        matches_by_text = [matcher.matches(text) for text in folded_texts]
        strengths = np.array(
            [
                _match_strength(text, matches)
                for text, matches in zip(folded_texts, matches_by_text)
            ]
        )
        terms = [
            sorted({term for _, term in matches.values()})
            for matches in matches_by_text
        ]
        return sigmoid(lexicon.bias + lexicon.slope * strengths), terms

    return annotate(
        docs, score_chunk, "toxicity_score double, toxic_terms array<string>"
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    known: Lexicon = Lexicon({}),
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend and calibrate the ``known`` lexicon on at most ``max_examples`` labelled documents.

    ``labels`` has a ``doc_id`` and a ``label`` (1 for toxic, 0 for clean); rows with a null in either
    are ignored. Words and stems significantly more frequent in toxic texts become terms, and phrases
    in which they are harmless become exceptions, up to ``max_terms`` of each. Terms that merely co-occur
    with higher-weighted ones are pruned. With no examples, the result is ``known``.
    """
    with temporary_workspace(docs.sparkSession) as workspace:
        sample = sample_labelled_docs(docs, labels, max_examples)
        examples = workspace.store(
            annotate(sample, lambda texts: [fold_text(texts.strings)], "text string")
        )
        terms = {**_find_enriched_terms(examples, max_terms, workspace), **known.terms}
        phrases = _find_exception_phrases(
            examples, replace(known, terms=terms), max_terms
        )
        false_positives = _find_false_positive_terms(
            examples,
            Lexicon(terms, (*known.exceptions, *phrases)),
            known.terms,
            workspace,
        )

        terms = {
            term: weight
            for term, weight in terms.items()
            if term not in false_positives
        }
        matcher = _Matcher(Lexicon(terms))
        new_exceptions = [
            phrase for phrase in phrases if matcher.matches(f" {phrase} ")
        ]
        return _calibrate_lexicon(
            replace(
                known, terms=terms, exceptions=(*known.exceptions, *new_exceptions)
            ),
            examples,
        )


class _Matcher:
    """Matches terms and exceptions with one automaton. Patterns are space-padded so that they match whole words."""

    def __init__(self, lexicon: Lexicon):
        entries = {**lexicon.terms, **dict.fromkeys(lexicon.exceptions)}
        self._automaton = ahocorasick.Automaton()
        for (entry, weight), phrase in zip(
            entries.items(), fold_text(pa.array(list(entries), pa.string()))
        ):
            if phrase.strip():
                for variant in generate_spelling_variants(
                    phrase.rstrip() if entry.endswith(STEM_WILDCARD) else phrase
                ):
                    self._automaton.add_word(variant, (len(variant), weight, entry))
        self._automaton.make_automaton()

    def matches(self, folded_text: str) -> dict[int, tuple[float, str]]:
        """Return the (weight, term) of each match, keyed by the position of its leading space."""
        if not len(self._automaton):
            return {}
        hits = [
            (last + 1 - length, last, *entry)
            for last, (length, *entry) in self._automaton.iter(folded_text)
        ]
        exception_starts, exception_ends = zip(
            (-1, -1), *sorted(hit[:2] for hit in hits if hit[2] is None)
        )
        max_exception_ends = list(accumulate(exception_ends, max))
        best_by_start = {}
        for start, last, weight, term in hits:
            if last > max_exception_ends[bisect_right(exception_starts, start) - 1]:
                best_by_start[start] = max(
                    best_by_start.get(start, (weight, term)), (weight, term)
                )
        return best_by_start


def _match_strength(
    folded_text: str, matches: Mapping[int, tuple[float, str]]
) -> float:
    total_weight = max(sum(weight for weight, _ in matches.values()), 0)
    return _per_hundred_words(total_weight, folded_text) ** 0.5


def _per_hundred_words(amount: float, folded_text: str) -> float:
    return 100 * amount / (folded_text.count(" ") - 1 + _SMOOTHING_WORDS)


def _find_enriched_terms(
    examples: DataFrame, max_terms: int, workspace: Workspace
) -> dict[str, float]:
    """Return words and stems enriched in toxic texts, weighted by the log of their frequency ratio's lower bound."""
    word, label = col("word"), col("label")
    aggs = [
        F.sum("n_toxic").alias("n_toxic"),
        F.sum("n").alias("n"),
        bit_or("texts").alias("texts"),
    ]
    # Hash each toxic text into a 64-bit bitmap, which is enough to check that a term occurs in a few distinct texts.
    text_bit = expr("label * shiftleft(1L, int(pmod(xxhash64(text), 64)))").alias(
        "texts"
    )
    occurrences = examples.select(
        "text", label.alias("n_toxic"), lit(1).alias("n"), text_bit
    )
    occurrences = occurrences.withColumn(
        "word", explode(array_distinct(split("text", " ")))
    ).filter(word != "")
    word_counts = workspace.store(occurrences.groupBy(word).agg(*aggs))
    n_toxic, n_total, _ = word_counts.agg(*aggs).first()
    if n_toxic in (None, 0, n_total):
        return {}

    stems = [
        when(F.length(word) >= size, concat(word.substr(1, size), lit(STEM_WILDCARD)))
        for size in _STEM_LENGTHS
    ]
    terms = word_counts.withColumn("term", explode(array(word, *stems))).dropna(
        subset="term"
    )
    toxic_rate = _wilson_lower_bound(col("n_toxic"), col("n"))
    enrichment = (
        toxic_rate / (1 - toxic_rate) * ((n_total - n_toxic) / n_toxic)
    ).alias("enrichment")
    candidates = (
        terms.groupBy("term").agg(*aggs).filter(bit_count("texts") >= _MIN_TOXIC_TEXTS)
    )
    enriched_df = candidates.select("*", enrichment).filter(
        col("enrichment") >= _MIN_ENRICHMENT
    )
    top_terms = enriched_df.orderBy(desc("enrichment"), "term").take(max_terms)

    # Drop stems that add little coverage over a longer term, since they would only match unrelated words.
    toxic_counts = {row.term: row.n_toxic for row in top_terms}
    stem_pairs = (
        (row.term[:size] + STEM_WILDCARD, row)
        for row in top_terms
        for size in _STEM_LENGTHS
    )
    redundant = {
        stem
        for stem, row in stem_pairs
        if stem != row.term and row.n_toxic >= 0.9 * toxic_counts.get(stem, 0)
    }
    return {
        row.term: float(np.log(row.enrichment))
        for row in top_terms
        if row.term not in redundant
    }


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval."""
    z = _STANDARD_ERRORS
    return (
        successes
        + z**2 / 2
        - z * sqrt(successes / trials * (trials - successes) + z**2 / 4)
    ) / (trials + z**2)


def _find_exception_phrases(
    examples: DataFrame, lexicon: Lexicon, max_phrases: int
) -> list[str]:
    """Return matched words, and bigrams containing them, that occur in several clean texts but rarely in toxic ones."""
    matcher = _Matcher(lexicon)

    def extract_phrases(text: str) -> list[str]:
        phrases = set()
        for start in matcher.matches(text):
            end = text.index(" ", start + 1)
            prev_start = max(text.rfind(" ", 0, start), 0)
            next_end = max(text.find(" ", end + 1), end)
            phrases |= {
                text[start + 1 : end],
                text[prev_start + 1 : end],
                text[start + 1 : next_end],
            }
        return list(phrases)

    phrases_df = annotate(
        examples,
        lambda texts: [list(map(extract_phrases, texts.strings.tolist()))],
        "phrases array<string>",
    )
    by_phrase = phrases_df.select("label", explode("phrases").alias("phrase")).groupBy(
        "phrase"
    )
    counts = by_phrase.agg(
        F.sum("label").alias("n_toxic"), F.sum(1 - col("label")).alias("n_clean")
    )
    exceptions_df = counts.filter(
        col("n_clean") >= _MIN_CLEAN_TEXTS + 10 * col("n_toxic")
    )
    return [
        row.phrase
        for row in exceptions_df.orderBy(desc("n_clean"), "phrase").take(max_phrases)
    ]


def _find_false_positive_terms(
    examples: DataFrame,
    lexicon: Lexicon,
    trusted_terms: Collection[str],
    workspace: Workspace,
) -> set[str]:
    """Return terms that are mostly false positives when they are the top-weighted match, except ``trusted_terms``.

    Examples are ordinary words from a heavily duplicated toxic text, or a stem that an insult shares with
    harmless words. Each text votes on its top-weighted term, and the vote saturates at one occurrence per
    hundred words. When a term is dropped, its texts fall back to their next term, which is then re-evaluated.
    """
    matcher = _Matcher(lexicon)

    def compute_votes(text: str) -> list[dict]:
        match_counts = Counter(matcher.matches(text).values())
        vote_per_match = _per_hundred_words(_VOTE_SCALE, text)
        ranked = sorted(match_counts.items(), reverse=True)
        return [
            {"term": term, "vote": min(math.ceil(n * vote_per_match), _VOTE_SCALE)}
            for (_, term), n in ranked
        ]

    votes_ddl = "ballot array<struct<term: string, vote: long>>"
    votes_df = annotate(
        examples,
        lambda texts: [list(map(compute_votes, texts.strings.tolist()))],
        votes_ddl,
        keep_text=False,
    )
    votes_df, dropped_terms = (
        workspace.store(votes_df.filter(F.size("ballot") > 0)),
        set(),
    )
    while True:
        top_term_vote = F.slice(
            F.filter("ballot", lambda vote: ~vote["term"].isin(dropped_terms)), 1, 1
        )
        by_term = votes_df.select("label", inline(top_term_vote)).groupBy("term")
        mostly_clean_df = by_term.agg(
            F.sum(col("vote") * (2 * col("label") - 1)).alias("lead")
        ).filter("lead < 0")
        false_positives = {row.term for row in mostly_clean_df.collect()}.difference(
            trusted_terms
        )
        if not false_positives:
            return dropped_terms
        dropped_terms |= false_positives


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Return ``lexicon`` with bias and slope fitted by logistic regression on each id's maximum match strength."""
    matcher = _Matcher(lexicon)

    def compute_strengths(texts: Texts) -> list[list[float]]:
        return [
            [
                _match_strength(text, matcher.matches(text))
                for text in texts.strings.tolist()
            ]
        ]

    by_doc = annotate(
        examples, compute_strengths, "strength double", keep_text=False
    ).groupBy("doc_id", "label")
    training_data = (
        by_doc.agg(F.max("strength").alias("strength")).toArrow().sort_by("doc_id")
    )
    if not len(training_data):
        return lexicon
    features = np.column_stack(
        [np.ones(len(training_data)), training_data["strength"].to_numpy()]
    )
    targets = smooth_labels(training_data["label"].to_numpy())
    weights = np.array([lexicon.bias, lexicon.slope])
    descend(
        [weights],
        lambda: [features.T @ (sigmoid(features @ weights) - targets)],
        n_steps=500,
        rate=0.1,
    )
    return replace(lexicon, bias=float(weights[0]), slope=float(weights[1]))
