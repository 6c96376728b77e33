"""Queries that run the corpus operators with production parameters on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from stockweave.llm.decontamination import find_contamination
from stockweave.llm.jaccard import cluster_near_duplicates
from stockweave.llm.language import fit_languages, identify_languages
from stockweave.llm.line_dedup import dedup_lines
from stockweave.llm.mixing import plan_mix
from stockweave.llm.quality import fit_quality, score_quality
from stockweave.llm.secret_examples import generate_synthetic_examples
from stockweave.llm.secret_scan import PATTERNS, TAGGED, find_secrets, fit_secret_tagger
from stockweave.llm.top_k import quantize_embeddings, top_inner_products
from stockweave.llm.toxicity import fit_lexicon, score_toxicity
from stockweave.llm.web_archives import (
    locate_records,
    read_records,
    resolve_revisits,
    write_packages,
)
from stockweave.llm.workspace import stored, temporary_workspace

# Assign source weights 5, 2 and 1 round-robin, target 1.5x the corpus size, and cap upsampling at 2x per source.
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}
# Minimum score for a classifier to predict the positive class.
SCORE_THRESHOLD = 0.3
# Placeholder, since the pages have no fetch timestamp.
CAPTURE_DATE = "1970-01-01T00:00:00Z"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", col("lang_score").alias("score"), "lang_spans"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.9, width=3
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts by kind, a digest of pattern-matched spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(
        docs, fit_secret_tagger(generate_synthetic_examples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans(TAGGED),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to web archives with payload deduplication, then read them back."""
    with temporary_workspace(spark) as workspace:
        packages = write_packages(
            read_table(spark, data_dir, "pages"), workspace.path, CAPTURE_DATE
        )
        payload_columns = {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha2("payload", 256),
        }
        records = read_records(locate_records(packages)).withColumns(payload_columns)
        records = stored(
            records.select(
                "page_id", *payload_columns, "record_type", "record_id", "refers_to"
            )
        )
    original_page_id = col("original_page_id").alias("refers_to")
    return resolve_revisits(records, list(payload_columns)).select(
        "page_id", *payload_columns, "record_type", original_page_id
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and a summary of the matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near-duplicates of an earlier line in the corpus."""
    cleaned = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    model = fit_quality(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out, *_prediction_columns("quality_score")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, along with its source's target."""
    planned = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic terms, using a lexicon trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    lexicon = fit_lexicon(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out, *_prediction_columns("toxicity_score"), "toxic_terms"
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by quantized inner product."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def _prediction_columns(score_col: str) -> list[Column]:
    return [
        col(score_col).alias("score"),
        (col(score_col) >= SCORE_THRESHOLD).cast("int").alias("predicted"),
    ]


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
