"""Test removal of duplicate and near-duplicate lines."""

import random
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from stockweave.llm import line_dedup, linking
from stockweave.llm.edit_distance import edit_distance
from stockweave.llm.line_dedup import dedup_lines
from stockweave.llm.workspace import Workspace
from tests.llm.support import (
    HUGE_CORPUS_CONF,
    LARGE_CORPUS_CONF,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    compute_connected_components,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def changed(rng, line, n_edits):
    tokens = line.split()
    for pos in rng.sample(range(len(tokens)), n_edits):
        tokens[pos] = f"other{rng.randrange(10**6)}"
    return " ".join(tokens)


def test_keeps_first_occurrence_ignoring_case_and_punctuation(spark):
    texts = [
        "Café du monde\nown words\n\n---\ncafé DU monde!",
        "CAFÉ, du  monde\r\n\n---\nwords own",
        "Own words.",
    ]
    assert collect_sorted_rows(dedup_lines(documents(spark, texts))) == [
        (0, "Café du monde\nown words\n\n---", 5, [4]),
        (1, "\n---\nwords own", 4, [0]),
        (2, "", 1, [0]),
    ]


def test_typographic_punctuation_and_lines_without_spaces(spark):
    rng = random.Random(4)
    ideographs = [chr(code_point) for code_point in range(0x4E00, 0x5600)]
    line, unrelated_line = ("".join(rng.choices(ideographs, k=40)) for _ in range(2))
    texts = [
        "It's a well-known fact...",
        "«It’s a\u00a0well—known fact…»",
        line,
        f"{line[:20]}，龍{line[21:]}。",
        unrelated_line,
    ]
    removed = collect_by_doc_id(
        dedup_lines(documents(spark, [*texts, "……\n……"])), "removed_lines"
    )
    assert removed == {0: [], 1: [0], 2: [], 3: [0], 4: [], 5: []}


@pytest.mark.parametrize("settings", [{}, HUGE_CORPUS_CONF])
def test_keeps_one_line_per_component_and_verification_rejects_false_positives(
    spark, configure, settings
):
    configure(settings)
    rng = random.Random(1)
    edit_chain = [generate_text(rng, 40)]
    for _ in range(15):
        edit_chain.append(changed(rng, edit_chain[-1], 1))
    # Fingerprints ignore word order, so only the edit distance check can distinguish these lines.
    reordered = [" ".join(rng.sample(edit_chain[0].split(), 40)) for _ in range(8)]
    texts = [f"{generate_text(rng, 12)}\n{line}" for line in edit_chain + reordered]
    removed = collect_by_doc_id(
        dedup_lines(documents(spark, texts), n_blocks=16), "removed_lines"
    )
    assert removed == {
        i: [1] if 0 < i < len(edit_chain) else [] for i in range(len(texts))
    }


def test_meets_recall_targets_and_keeps_lines_below_similarity_threshold(spark):
    rng = random.Random(2)
    cases = {(12, 1): 0.85, (30, 1): 0.95, (30, 2): 0.6, (300, 3): 0.7, (10, 3): 0}
    originals = [
        (case, generate_text(rng, case[0])) for case in cases for _ in range(200)
    ]
    docs_df = documents(
        spark, [f"{line}\n{changed(rng, line, case[1])}" for case, line in originals]
    )
    removed = collect_by_doc_id(dedup_lines(docs_df), "removed_lines")
    assert all(line_numbers in ([], [1]) for line_numbers in removed.values())
    recall = {
        case: sum(bool(removed[200 * i + j]) for j in range(200)) / 200
        for i, case in enumerate(cases)
    }
    assert (
        all(recall[case] >= min_recall for case, min_recall in cases.items())
        and recall[10, 3] == 0
    ), recall


def test_default_result_matches_brute_force(spark):
    # The lines and their corrupted copies are synthetic test data.
    rng, lines = random.Random(5), []
    for n_words in [*range(1, 32), 60, 100] * 2:
        line = words(rng, n_words)
        lines += [line, changed(rng, " ".join(line), n_words // 5 + 1).split()]
        lines.append(
            [f"other{word}" if i % 5 == 3 else word for i, word in enumerate(line)]
        )
        lines.append([word for i, word in enumerate(line) if i % 5 != 2])
        lines.append(
            [
                token
                for i, word in enumerate(line)
                for token in ["added"] * (i % 4 == 2) + [word]
            ]
        )
    pairs = combinations(enumerate(lines), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    expected = {
        i: [] if i == component_id else [0]
        for i, component_id in compute_connected_components(
            range(len(lines)), edges
        ).items()
    }
    assert (
        collect_by_doc_id(
            dedup_lines(documents(spark, map(" ".join, lines))), "removed_lines"
        )
        == expected
    )


def test_edge_case_texts_and_conflicting_columns(spark):
    repetitive_text = "\n".join(words(random.Random(3), 2) * 30_000)
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " more", repetitive_text]
    )
    results = collect_by_doc_id(
        dedup_lines(
            add_conflicting_columns(docs_df, "n_lines", "text_hash", "removed_lines")
        )
    )
    assert [results[i].text for i in range(9)] == [
        *EDGE_CASE_TEXTS,
        "",
        "\n".join(repetitive_text.split()[:2]),
    ]
    assert (results[0].n_lines, results[1].n_lines, results[8].n_lines) == (
        0,
        1,
        60_000,
    )
    assert (results[0].numbers, results[0].text_hash) == ("extra", "extra")


def test_null_and_duplicate_ids(spark):
    docs_df = documents(
        spark,
        [
            (None, "shared line\nown"),
            (5, "shared line"),
            (5, "shared line"),
            (5, "another"),
        ],
    )
    expected = [(None, "own"), (5, "another"), (5, "shared line"), (5, "shared line")]
    assert collect_sorted_rows(dedup_lines(docs_df), "doc_id", "text") == expected


def test_removals_above_broadcast_threshold_with_edge_case_ids_and_conflicting_columns(
    spark, configure
):
    configure(LARGE_CORPUS_CONF)
    rows = [
        (1, "shared line"),
        (None, "shared line\nown"),
        (2, "shared line"),
        (2, "shared line"),
        (3, None),
    ]
    deduped_df = dedup_lines(
        add_conflicting_columns(documents(spark, rows), "text_hash", "_slot", "_bits")
    )
    expected = [(None, "own"), (1, "shared line"), (2, ""), (2, ""), (3, None)]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "numbers") == [
        (*row, "extra") for row in expected
    ]


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_shared_phrase_does_not_cause_excessive_row_replication(spark, monkeypatch):
    rng = random.Random(6)
    shuffled_row_counts = []
    original_per_tile = linking._per_tile
    lines = [
        f"{generate_text(rng, 8)} copyright reserved throughout everywhere {generate_text(rng, 8)}"
        for _ in range(4000)
    ]

    def spy_per_tile(tiles_df, **options):
        shuffled_row_counts.append(tiles_df.count())
        return original_per_tile(tiles_df, **options)

    monkeypatch.setattr(linking, "_per_tile", spy_per_tile)
    deduped_df = dedup_lines(documents(spark, [*lines, changed(rng, lines[0], 3)]))
    assert collect_sorted_rows(deduped_df.filter("text = ''"), "doc_id") == [(4000,)]
    assert sum(shuffled_row_counts) < 3 * len(lines)


def test_signatures_are_truncated_and_shuffle_files_are_released_between_stages(
    spark, monkeypatch
):
    events = []
    original_shared_signatures = line_dedup.shared_signatures

    def spy_shared_signatures(df, sign, n_signatures):
        events.append(
            max(
                int(signatures.max()).bit_length()
                for _, signatures in sign(df.toArrow().to_batches())
            )
        )
        return original_shared_signatures(df, sign, n_signatures)

    monkeypatch.setattr(line_dedup, "shared_signatures", spy_shared_signatures)
    monkeypatch.setattr(
        Workspace, "release_shuffles", lambda workspace: events.append("released")
    )
    line = generate_text(random.Random(7), 200)
    assert collect_by_doc_id(
        dedup_lines(documents(spark, [line, f"{line} more"])), "removed_lines"
    ) == {0: [], 1: [0]}
    # Signatures are 17 bits wide: 9 to index the 401 words, plus 8 spare bits.
    assert events[:3] == ["released", 17, "released"]


@pytest.mark.parametrize("rows_per_batch, most_calls", [(10_000, 2), (7, 130)])
def test_small_candidate_groups_are_verified_in_batches(
    spark, monkeypatch, rows_per_batch, most_calls
):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(8)
    stages = []
    batch_sizes = []
    lines = [generate_text(rng, 20) for _ in range(300)]
    texts = [
        f"{line}\n{changed(rng, line, 2)}\n{changed(rng, line, 4)}" for line in lines
    ]
    original_map_batches = linking.map_batches
    original_normalised = line_dedup._normalised

    def spy_map_batches(tiles_df, batch_fn, columns):
        stages.append((tiles_df.toArrow().combine_chunks(), batch_fn))
        return original_map_batches(tiles_df, batch_fn, columns)

    monkeypatch.setattr(linking, "map_batches", spy_map_batches)
    assert collect_by_doc_id(
        dedup_lines(documents(spark, texts)), "removed_lines"
    ) == dict.fromkeys(range(300), [1, 2])

    monkeypatch.setattr(
        line_dedup,
        "_normalised",
        lambda strings: batch_sizes.append(len(strings))
        or original_normalised(strings),
    )
    tiles, verify = stages[-1]
    assert sum(map(len, verify(tiles.to_batches(rows_per_batch)))) == 600
    assert sum(batch_sizes) == 900 and len(batch_sizes) <= most_calls


def test_long_near_duplicates_are_not_stored_once_per_signature(
    spark, configure, monkeypatch
):
    # The lines and their corrupted copies are synthetic test data.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(9)
    written_row_counts = []
    original_write = Workspace.write
    lines = [generate_text(rng, 200) for _ in range(20)]

    def spy_write(workspace, df):
        written_df = original_write(workspace, df)
        written_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(Workspace, "write", spy_write)
    deduped_df = dedup_lines(
        documents(spark, lines + [changed(rng, line, 2) for line in lines])
    )
    assert collect_by_doc_id(deduped_df, "removed_lines") == {
        i: [0] if i >= 20 else [] for i in range(40)
    }
    assert max(written_row_counts) < 200


@pytest.mark.parametrize("settings", [{}, LARGE_CORPUS_CONF])
def test_removes_exact_copies_of_near_duplicates(spark, configure, settings):
    # The lines and their corrupted copies are synthetic test data.
    configure(settings)
    rng = random.Random(10)
    line_a, line_b, line_c = (generate_text(rng, 20) for _ in range(3))
    variant_a = changed(rng, line_a, 2)
    variant_b = changed(rng, line_b, 2)
    duplicate_row = (2, f"{variant_a}\n{line_c}\n{variant_b}\n{variant_a}\n{line_a}")
    rows = [
        (None, f"{variant_b}\n{changed(rng, line_c, 1)}"),
        duplicate_row,
        duplicate_row,
        (1, f"{line_a}\n\n{line_b}"),
    ]
    actual = collect_sorted_rows(
        dedup_lines(documents(spark, rows)), "doc_id", "removed_lines"
    )
    assert actual == [(None, [0, 1]), (1, []), (2, [0, 2, 3, 4]), (2, [0, 2, 3, 4])]


def test_first_byte_filter_covers_all_separators_and_ideographs():
    characters = pa.array(
        [
            chr(code_point)
            for code_point in range(0x80, 0x110000)
            if not 0xD800 <= code_point < 0xE000
        ]
    )
    separators_replaced = pc.replace_substring_regex(
        pc.utf8_lower(characters), line_dedup._NON_ASCII_SEPARATOR_PATTERN, " "
    )
    assert line_dedup._normalised(characters).equals(
        pc.replace_substring_regex(separators_replaced, r"\p{Han}", r" \0 ")
    )
