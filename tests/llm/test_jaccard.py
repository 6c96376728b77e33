"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import pytest

from stockweave.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    HUGE_CORPUS_CONF,
    LARGE_CORPUS_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    compute_connected_components,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def brute_force_duplicate_groups(texts, threshold, width):
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    non_empty = [
        (doc_id, shingles) for doc_id, shingles in enumerate(shingle_sets) if shingles
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(non_empty, 2)
        if len(a & b) >= Fraction(threshold) * len(a | b)
    ]
    degrees = Counter(chain(*edges))
    components = compute_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_id, degrees[i])
        for i, component_id in components.items()
    ]


def corpus():
    """Generate copies above and below the threshold, an edit chain, a large cluster, boilerplate and short texts."""
    rng, texts = random.Random(5), []

    def apply_random_edits(original, n_edits):
        edited = list(original)
        for _ in range(n_edits):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
        return edited

    for length in (8, 20, 45, 100, 230, 600):
        original = words(rng, length)
        texts += [
            apply_random_edits(original, n_edits)
            for n_edits in (0, 0, 1, 1, 2, 3, length // 50, length // 40)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 7))
    cluster_base = words(rng, 120)
    boilerplate = words(rng, 70)
    texts += [apply_random_edits(cluster_base, rng.randint(1, 4)) for _ in range(50)]
    texts += [boilerplate + words(rng, rng.randint(1, 60)) for _ in range(30)]
    texts += [
        rng.choices(["a", "A", "b", "É", "é"], k=rng.randint(0, 7)) for _ in range(40)
    ]
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", "\t \x0b"]).join(text) for text in texts]


@pytest.mark.parametrize(
    "threshold, width, settings",
    [("0.9", 3, {}), ("0.8", 5, {}), ("0.9", 3, HUGE_CORPUS_CONF)],
)
def test_clusters_match_brute_force(spark, configure, threshold, width, settings):
    configure(settings)
    clusters_df = cluster_near_duplicates(
        documents(spark, corpus()), float(threshold), width, count_links=True
    )
    assert collect_sorted_rows(clusters_df) == brute_force_duplicate_groups(
        corpus(), threshold, width
    )


def test_similarity_threshold_is_inclusive(spark):
    first = words(random.Random(1), 12)
    second = words(random.Random(2), 11)
    texts = [" ".join(text) for text in (first, first[:-1], second, second[:-1])]
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts), 0.9, 3)
    ) == [(0, 10, 0), (1, 9, 0), (2, 9, 2), (3, 8, 3)]


def test_edge_case_texts_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " and a little more",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "n_shingles", "component_id"
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(docs_df, count_links=True)
    ) == brute_force_duplicate_groups(texts, "0.8", 5)


@pytest.mark.parametrize("settings", [{}, LARGE_CORPUS_CONF])
def test_null_and_duplicate_ids(spark, configure, settings):
    configure(settings)
    text_a = generate_text(random.Random(1), 14)
    text_b = generate_text(random.Random(2), 14)
    docs_df = documents(
        spark,
        [
            (None, text_a),
            (1, text_a),
            (1, text_a),
            (2, text_a),
            (2, text_b),
            (3, text_b + " more"),
        ],
    )
    clusters = collect_sorted_rows(
        cluster_near_duplicates(docs_df), "doc_id", "component_id"
    )
    assert clusters == [(None, None), (1, 1), (1, 1), (2, 1), (2, 1), (3, 1)]
    deduped_df = drop_near_duplicates(add_conflicting_columns(docs_df))
    assert collect_sorted_rows(deduped_df, "doc_id", "node") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
