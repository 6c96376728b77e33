"""Test language identification on synthetic languages."""

import random

import pytest

from stockweave.llm.language import fit_languages, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "tion é que eau ment ou la ri".split(),
    "cc": "да ко ми ру ст ов".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 60, SYLLABLES_BY_LANGUAGE[lang]))
        for lang in ["aa", *SYLLABLES_BY_LANGUAGE] * 10
    ]
    invalid_rows = [(None, "ein text"), ("aa", None), ("no letters", "123")]
    return fit_languages(
        spark.createDataFrame(rows + invalid_rows, "lang string, text string")
    )


def test_only_labels_with_words_are_learned(model):
    assert model.languages == ("aa", "bb", "cc")


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    expected = list(SYLLABLES_BY_LANGUAGE) * 30
    texts = [
        rng.choice([str, str.upper])(
            generate_text(rng, rng.randint(3, 40), SYLLABLES_BY_LANGUAGE[lang])
        )
        for lang in expected
    ]
    results = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    assert [results[i].lang_pred for i in range(len(expected))] == expected
    assert min(row.lang_score for row in results.values()) > 0.95


def test_segments_mixed_language_text_but_ignores_single_loanword(spark, model):
    rng = random.Random(3)
    segments = [
        (lang, generate_text(rng, n_words, SYLLABLES_BY_LANGUAGE[lang]))
        for lang, n_words in [("aa", 20), ("bb", 90), ("cc", 1), ("aa", 15)]
    ]
    mixed_text = "😀 " + ". ".join(text for _, text in segments)
    loanword_text = f"{segments[0][1]} mentéque {segments[3][1]}"
    results = collect_by_doc_id(
        identify_languages(documents(spark, [mixed_text, loanword_text]), model)
    )
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in results[0].lang_spans
    ] == segments
    assert results[0].lang_pred == "bb" and 0.6 < results[0].lang_score < 0.8
    assert [tuple(span) for span in results[1].lang_spans] == [
        (0, len(loanword_text), "aa")
    ]


def test_edge_case_texts_and_conflicting_columns(spark, model):
    docs_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "漢字", "́"]), "lang_pred", "LANG_SCORE"
    )
    results = collect_by_doc_id(identify_languages(docs_df, model))
    for i in (0, 1, 2, 3, 8):
        assert (results[i].lang_pred, results[i].lang_score, results[i].lang_spans) == (
            "und",
            0,
            [],
        )
    assert all(
        results[i].lang_pred in SYLLABLES_BY_LANGUAGE
        and 0 <= results[i].lang_score <= 1
        for i in (4, 5)
    )
    assert [tuple(span) for span in results[6].lang_spans] == [
        (0, len(EDGE_CASE_TEXTS[6]), "aa")
    ]
    assert (results[7].lang_pred, results[7].lang_score, results[7]["dotted.name"]) == (
        "aa",
        0,
        "extra",
    )


def test_null_ids_and_duplicate_rows_get_same_prediction(spark, model):
    result_df = identify_languages(
        documents(spark, [(None, "дако мирустов")] * 2 + [(1, "дако мирустов")] * 2),
        model,
    )
    assert [row.lang_pred for row in result_df.collect()] == ["cc"] * 4


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert collect_by_doc_id(
        identify_languages(documents(spark, ["some text"]), empty_model), "lang_pred"
    ) == {0: "und"}


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(
            spark.range(3).selectExpr("id AS lang", "'word' AS text"), max_languages=2
        )
