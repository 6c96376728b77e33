"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import random
import string

import pytest

from stockweave.llm.secret_examples import generate_synthetic_examples
from stockweave.llm.secret_scan import (
    find_secrets,
    fit_secret_tagger,
    find_pattern_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

HEX = "0123456789abcdef" * 2


def create_background_docs(spark, seed, n_texts):
    rng = random.Random(seed)
    return documents(
        spark,
        [
            f"{generate_text(rng, 9)}, {generate_text(rng, 4)}.\n{generate_text(rng, 7)}"
            for _ in range(n_texts)
        ],
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_secret_tagger(
        generate_synthetic_examples(create_background_docs(spark, 1, 1500))
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (f'😀 Token = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        ("API_KEY': abc+/= apikey=short", [("assign", "abc+/=")]),
        ("secret=token=abcdef", [("assign", "token=abcdef")]),
        ("ſecret=abcdefgh toKen=abcdefgh passwd\t=abcdefgh", []),
        ("AKIA" + "A" * 15 + " xAKIA" + "B" * 17, [("access", "AKIA" + "B" * 17)]),
        (f"{HEX[:23]} {HEX.upper()} g{HEX[:24]}g", [("hex", HEX[:24])]),
    ],
)
def test_find_pattern_spans(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_pattern_spans(text)
    ] == expected


def test_held_out_precision_and_recall(spark, tagger):
    held_out_df = generate_synthetic_examples(
        create_background_docs(spark, 2, 300), max_lines=600
    ).filter("length(text) > 90")
    rows = find_secrets(held_out_df, tagger).collect()
    true_spans = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    detected_spans = {
        (i, span.start, span.end): span.kind
        for i, row in enumerate(rows)
        for span in row.secrets
    }
    tagged_spans = {span for span, kind in detected_spans.items() if kind == "tagged"}
    assert len(true_spans & detected_spans.keys()) >= 0.92 * len(true_spans)
    assert (
        len(true_spans & tagged_spans)
        >= 0.92 * len(tagged_spans)
        >= 0.4 * len(true_spans)
    )


def test_tagger_detects_secrets_missed_by_patterns(spark, tagger):
    key = "".join(random.Random(3).choices(string.ascii_letters + string.digits, k=36))
    cases = {
        f"é😀 push with ghp_{key} today": [("tagged", f"ghp_{key}")],
        f"curl -H 'Authorization: Bearer {key}'": [("tagged", key)],
        "postgres://shop:Xk29fmQ7zp@db.example.org/orders": [("tagged", "Xk29fmQ7zp")],
        f'token = "{HEX}"': [("assign", HEX), ("hex", HEX)],
        "mail ann.77@post3.example.com from 10.2.3.44 about the secret of the garden, order 4411223344556677": [],
    }
    rows_by_id = collect_by_doc_id(find_secrets(documents(spark, cases), tagger))
    spans = [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for _, row in sorted(rows_by_id.items())
    ]
    assert spans == list(cases.values())


def test_unlabeled_corpus_keys_are_not_learned_as_negatives(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choices(HEX.upper(), k=40)) for _ in range(300)]
    lines = [
        f'{generate_text(rng, 3)} "{key}" {generate_text(rng, 3)}' for key in keys
    ] + [generate_text(rng, 7) for _ in range(900)]
    docs_df = documents(spark, [line.replace(" ", "?! ") for line in lines])
    rows = find_secrets(
        docs_df, fit_secret_tagger(generate_synthetic_examples(docs_df))
    ).collect()
    detected_keys = {
        row.text[start:end] for row in rows for _, start, end in row.secrets
    }
    assert detected_keys <= set(keys) and len(detected_keys) >= 0.95 * len(keys)


def test_edge_case_texts_and_conflicting_columns(spark, tagger):
    long_text = f"{EDGE_CASE_TEXTS[-1]} {HEX}"
    docs_df = add_conflicting_columns(
        documents(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
        ),
        "secrets",
    )
    spans = [
        list(map(tuple, row.secrets)) for row in find_secrets(docs_df, tagger).collect()
    ]
    assert spans == [[]] * 7 + [[("hex", len(long_text) - 32, len(long_text))]] * 2


def test_empty_tables(spark, tagger):
    assert find_secrets(documents(spark, []), tagger).collect() == []
    assert generate_synthetic_examples(documents(spark, []), max_lines=40).count() == 20
    untrained_tagger = fit_secret_tagger(
        generate_synthetic_examples(documents(spark, [None]), max_lines=0)
    )
    assert collect_by_doc_id(
        find_secrets(documents(spark, [HEX, None]), untrained_tagger), "secrets"
    ) == {0: [("hex", 0, 32)], 1: []}
