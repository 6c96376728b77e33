"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a Spark session, the previous stage's output and the corpus directory.
Its output is materialized as Parquet before the next stage starts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from stockweave.llm.decontamination import find_contamination
from stockweave.llm.jaccard import drop_near_duplicates
from stockweave.llm.language import UNDETERMINED, fit_languages, identify_languages
from stockweave.llm.line_dedup import dedup_lines
from stockweave.llm.mixing import mix_sources
from stockweave.llm.queries import MIX_CONFIG, read_table
from stockweave.llm.workspace import stored, temporary_workspace
from stockweave.session import get_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Low enough to accept a document that is split evenly between three known languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the corpus's languages and set ``lang`` to the predicted language.

    The model is fitted on documents with a ``lang`` label. If none is labeled, the result is empty.
    """
    predictions = identify_languages(
        docs.select(*DOCUMENT_COLUMNS), fit_languages(docs)
    )
    accepted = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("lang_score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result."""
    deduplicated = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    return _replace_text(
        deduplicated.filter((size("removed_lines") == 0) | col("text").rlike(r"\S")),
        col("text"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), threshold=0.8, width=5)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from those with only minor overlap."""
    flagged = find_contamination(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return _replace_text(flagged.filter(~col("contaminated")), col("clean_text"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy`` indexes a document's copies."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), **MIX_CONFIG).select(
        *DOCUMENT_COLUMNS, "copy"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents`` in ``sf_dir``, decontaminated against its ``benchmark`` table."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return stored(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Make the training mix of a corpus folder and write it to a new folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="folder to create")
    args = parser.parse_args()
    run(get_session("stockweave corpus"), args.corpus).write.parquet(args.target)


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumns(
        {"text": text, "n_chars": length(text).cast("long")}
    ).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
