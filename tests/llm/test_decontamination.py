"""Test benchmark contamination detection against a brute-force n-gram scan."""

import random
import re

import pytest

from stockweave.llm.decontamination import find_contamination
from tests.llm.support import (
    HUGE_CORPUS_CONF,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def create_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_overlap(text, items, window):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + width])
            for i in range(len(item_tokens) - width + 1)
            if width
        }
        for start in (
            i for i in range(len(tokens)) if tuple(tokens[i : i + width]) in ngrams
        ):
            hit_positions |= set(range(start, start + width))
            item_ids |= {str(item_id)} - {"None"}
    return (
        len(tokens),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


def assert_equals_brute_force(spark, texts, items, window, **options):
    docs_df = add_conflicting_columns(
        documents(spark, texts), "n_hit", "item_id", "contaminated"
    )
    results = collect_by_doc_id(
        find_contamination(
            docs_df,
            add_conflicting_columns(create_items_df(spark, items), "doc_id"),
            window,
            **options,
        )
    )
    summaries = [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for _, row in sorted(results.items())
    ]
    assert summaries == [brute_force_overlap(text, items, window) for text in texts]


@pytest.mark.parametrize(
    "settings, shard_bytes", [({}, 10**6), (HUGE_CORPUS_CONF, 300)]
)
def test_overlapping_hits_with_small_vocabulary(
    spark, configure, settings, shard_bytes
):
    configure(settings)
    rng = random.Random(1)

    def make_text(n_words):
        return rng.choice([" ", ", ", "_\n"]).join(
            rng.choices(["a", "B", "b", "é", "É", "7"], k=n_words)
        )

    items = [
        (rng.choice([None, *range(5, 15)]), make_text(rng.randint(3, 9)))
        for _ in range(20)
    ]
    texts = [make_text(rng.randint(0, 120)) for _ in range(80)]
    assert_equals_brute_force(
        spark, texts, items + items[:3], window=5, shard_bytes=shard_bytes
    )


def test_hit_spans_are_merged_and_removed(spark):
    item_words = words(random.Random(2), 20)
    text = f"😀é start: {' '.join(item_words[:15]).upper()}, end. {'-'.join(item_words[5:])}"
    fragments = [" ".join(item_words[:7]), " ".join(item_words[7:14])]
    results = collect_by_doc_id(
        find_contamination(
            documents(spark, [text, *fragments]),
            create_items_df(spark, [(1, " ".join(item_words))]),
        )
    )
    assert [text[start:end] for start, end in results[0].hit_spans] == [
        " ".join(item_words[:15]).upper(),
        "-".join(item_words[5:]),
    ]
    assert [results[i].clean_text for i in range(3)] == [
        "😀é start: , end. ",
        *fragments,
    ]


def test_five_percent_word_overlap_is_flagged_as_contaminated(spark):
    rows = [
        (None, f"needle {generate_text(random.Random(3), n_filler_words)}")
        for n_filler_words in (19, 19, 20)
    ]
    result_df = find_contamination(
        documents(spark, rows), create_items_df(spark, [(1, "Needle!")])
    )
    assert sorted(result_df.select("n_words", "contaminated").collect()) == [
        (20, True),
        (20, True),
        (21, False),
    ]


def test_edge_case_texts_in_both_tables(spark):
    assert_equals_brute_force(
        spark,
        EDGE_CASE_TEXTS,
        list(enumerate(text and text[:300_000] for text in EDGE_CASE_TEXTS)),
        13,
    )


@pytest.mark.parametrize(
    "texts, items",
    [([], [(1, "an item")]), (["a text"], []), ([None], [(1, "an item")])],
)
def test_empty_tables(spark, texts, items):
    assert_equals_brute_force(spark, texts, items, 13)
