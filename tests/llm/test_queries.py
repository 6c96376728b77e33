"""Tests for the corpus queries and pipeline, using the sample tables and a small synthetic corpus."""

import hashlib
import random

import duckdb
import pytest
from pyspark.sql.functions import avg, col, count_if, expr, when

import corpus_pipeline
from stockweave.llm import queries
from stockweave.llm.quality import fit_quality
from stockweave.llm.toxicity import Lexicon, fit_lexicon
from stockweave.sql_specs import load_sql
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES_WITH_SQL = [
    "near_duplicate_groups",
    "archived_pages",
    "benchmark_overlap",
    "best_inner_products",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    data_dir = get_sample_dir("sf0.01")
    result_df = getattr(queries, name)(spark, data_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(load_sql(name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "query, table, is_right, least",
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
        (queries.quality_scores, "labels", "predicted = quality", 0.96),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.96),
    ],
)
def test_held_out_accuracy(spark, query, table, is_right, least):
    data_dir = get_sample_dir("sf0.01")
    evaluation_df = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, table), "doc_id", "left"
    )
    accuracy = avg(when(col("held_out"), expr(is_right).cast("int")))
    n_scored, accuracy = evaluation_df.agg(
        count_if(col("score").between(0, 1)), accuracy
    ).first()
    assert (
        n_scored == queries.read_table(spark, data_dir, "documents").count()
        and accuracy >= least
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_lexicon])
def test_collected_sample_respects_max_examples_with_duplicate_ids(
    spark, monkeypatch, fit
):
    rng, collected_counts = random.Random(1), []
    docs_df = documents(
        spark,
        [
            (n % 3, generate_text(rng, 5 + n) + " slimecap" * (n % 3 == 0))
            for n in range(90)
        ],
    )
    original_to_arrow = type(docs_df).toArrow

    def to_arrow_spy(df):
        collected_counts.append(df.count())
        return original_to_arrow(df)

    monkeypatch.setattr(type(docs_df), "toArrow", to_arrow_spy)
    fit_kwargs = {"known": Lexicon({"slimecap": 1})} if fit is fit_lexicon else {}
    fit(
        docs_df,
        spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, label int"),
        max_examples=3,
        **fit_kwargs,
    )
    assert collected_counts == [3]


def test_secret_digest_matches_listed_pattern_spans(spark):
    rows = queries.secret_spans(spark, get_sample_dir("sf0.01")).collect()
    for row in rows:
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("tagged:")
        ]
        assert len(pattern_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
    assert any(row.n_assign for row in rows)


def test_assignment_span_covers_full_match(spark, tmp_path):
    # These credentials are fake test data.
    texts = ['😀 Token = "' + "0a" * 12 + '"', "my_API_KEY': abc+/= apikey=short", None]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [b"assign:2:35,hex:11:35", b"assign:3:19", b""]
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans).hexdigest() for spans in expected
    ]
    assert [(row.n_assign, row.n_access, row.n_hex) for row in rows] == [
        (1, 0, 1),
        (1, 0, 0),
        (0, 0, 0),
    ]


def write_corpus(spark, data_dir, doc_rows, benchmark_rows):
    add_conflicting_columns(
        spark.createDataFrame(doc_rows, DOCUMENTS_SCHEMA), "copy"
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    first_text, second_text, footer, benchmark_text, long_text = (
        generate_text(rng, n_words) for n_words in (90, 60, 10, 20, 600)
    )
    texts = {
        0: f"{first_text}\n{footer}",
        1: f"{second_text}\n{footer.upper()}!",
        2: "12345 ...",
        3: None,
        4: f"{second_text}\n{footer}",
        5: "\n".join(
            " ".join(first_text.split()[start : start + 10])
            for start in range(0, 90, 10)
        ),
        6: f"{generate_text(rng, 50)} {benchmark_text}",
        7: f"{long_text} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "aa" if doc_id else None, "web" if doc_id else None, None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])

    docs_df = queries.read_table(spark, data_dir, "documents")
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}.parquet")
        docs_df = queries.read_table(spark, data_dir, name)
        assert docs_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        doc_ids_by_stage.append(sorted(collect_by_doc_id(docs_df)))
    assert doc_ids_by_stage == [
        [0, 1, 4, 5, 6, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 6, 7],
        [0, 1, 7],
    ]
    expected = [
        (doc_id, text, "aa", len(text))
        for doc_id, text in [(0, texts[0]), (1, second_text), (7, f"{long_text} ")]
    ]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "lang", "n_chars") == expected

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(
        mixed_df.filter("copy = 0").drop("copy")
    ) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(mixed_df.filter("doc_id = 0"), "copy") == [(0,), (1,)]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
