"""Tests for toxicity lexicon matching and fitting. The toxic terms are invented for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stockweave.llm.folding import fold_text
from stockweave.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"
LEXICON = Lexicon(
    {"slimecap": 2.0, "grot*": 1.0, "wet sock": 3.0, "sea": 1.0},
    ["slimecap mushroom", "grotto"],
)


def test_fold_text_normalizes_case_punctuation_and_homoglyphs():
    texts = [
        "Sl1m3c@p!!  WET-$ock",
        "ѕlіmесар ｓｅａ s​ea",
        "534 apples,「é」 x$$$",
        None,
    ]
    assert fold_text(pa.array(texts)) == [
        " sl1mecap wet sock ",
        " slimecap sea sea ",
        " 534 apples é x ",
        " ",
    ]


def test_matching_handles_obfuscation_stems_phrases_and_exceptions(spark):
    cases = {
        "you 511m3c4p": ["slimecap"],
        "SL!MЕСАР!!": ["slimecap"],
        "grottiest wet,\nsock": ["grot*", "wet sock"],
        "seasonal slimecaps in an ingrot 534": [],
        "a slimecap mushroom in the grotto": [],
        "slimecap slimecap mushroom": ["slimecap"],
    }
    terms_by_id = collect_by_doc_id(
        score_toxicity(documents(spark, cases), LEXICON), "toxic_terms"
    )
    assert [terms_by_id[doc_id] for doc_id in range(len(cases))] == list(cases.values())


def test_score_increases_with_term_weight_and_decreases_with_text_length(spark):
    texts = [
        "wet sock",
        "grot x",
        f"grot {generate_text(random.Random(1), 500)}",
        "harmless",
    ]
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, texts), LEXICON), "toxicity_score"
    )
    assert 1 > scores[0] > scores[1] > 0.5 > scores[2] > scores[3] > 0


def examples(seed, n_texts):
    rng, labeled_texts = random.Random(seed), []
    for _ in range(n_texts):
        tokens = words(rng, rng.randint(20, 150))
        is_toxic = rng.random() < 0.15
        toxic_terms = [
            rng.choice(["slimecap", "grot" + rng.choice(SYLLABLES)]) for _ in range(3)
        ]
        for term in (
            toxic_terms if is_toxic else ["slimecap mushroom"] * (rng.random() < 0.03)
        ):
            tokens.insert(rng.randrange(len(tokens)), term)
        labeled_texts.append((" ".join(tokens), int(is_toxic)))
    return labeled_texts


def test_fitted_lexicon_generalizes_to_held_out_texts(spark):
    texts, labels = zip(*examples(1, 600))
    labels = spark.createDataFrame(
        [*enumerate(labels), (None, 1), (600, 1), (601, None)] * 2, LABELS_SCHEMA
    )
    lexicon = fit_lexicon(
        add_conflicting_columns(documents(spark, [*texts, None, ""]), "word"),
        labels,
        Lexicon({"wet sock": 3}),
    )
    assert {"slimecap", "grot*", "wet sock"} <= set(
        lexicon.terms
    ) and "sli*" not in lexicon.terms
    assert list(lexicon.exceptions) == ["slimecap mushroom"]

    texts, labels = zip(*examples(2, 400))
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, texts), lexicon), "toxicity_score"
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.3) == label for doc_id, label in enumerate(labels)]
        )
        >= 0.99
    )


def test_benign_cooccurring_words_are_not_learned_as_toxic(spark):
    rng = random.Random(3)
    labeled_texts = examples(1, 600)
    labeled_texts += [
        (f"{generate_text(rng, 30)} slimecap turnip kettle", 1) for _ in range(40)
    ]
    labeled_texts += [
        (f"{generate_text(rng, 15)} {word} {generate_text(rng, 15)}", 0)
        for word in ("turnip", "kettle") * 20
    ]
    texts, labels = zip(*labeled_texts)
    labels = spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA)
    lexicon = fit_lexicon(documents(spark, texts), labels, Lexicon({"kettle": 0.1}))
    assert {"slimecap", "kettle"} <= set(lexicon.terms)
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, ["turnip " * 50, "you slimecap"]), lexicon),
        "toxicity_score",
    )
    assert scores[0] < 0.1 and scores[1] > 0.5


def test_edge_case_texts_and_conflicting_columns(spark):
    rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " slimecap"]
    ] * 2
    scored_rows = score_toxicity(
        add_conflicting_columns(documents(spark, rows), "toxicity_score"), LEXICON
    ).collect()
    assert [row.toxic_terms for row in scored_rows] == ([[]] * 7 + [["slimecap"]]) * 2
    assert [row.toxicity_score for row in scored_rows[:7]] == pytest.approx(
        [1 / (1 + np.exp(4))] * 7
    )


def test_empty_tables(spark):
    assert score_toxicity(documents(spark, []), LEXICON).collect() == []
    empty_lexicon = fit_lexicon(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        collect_by_doc_id(
            score_toxicity(documents(spark, ["slimecap"]), empty_lexicon),
            "toxicity_score",
        )[0]
        < 0.1
    )
