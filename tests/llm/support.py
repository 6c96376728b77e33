"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockweave.llm.components import LINKS_PER_TASK_SETTING
from stockweave.llm.linking import BLOCK_ROWS_SETTING
from stockweave.llm.workspace import BROADCAST_SETTING
from tests.support import HUGE_DATA_CONF

# Disable broadcasts and force even a few rows to span multiple blocks and tasks.
HUGE_CORPUS_CONF = {
    **HUGE_DATA_CONF,
    BROADCAST_SETTING: "-1",
    BLOCK_ROWS_SETTING: "3",
    LINKS_PER_TASK_SETTING: "60",
}
# Set the broadcast threshold so that a few result rows exceed it, but a Bloom filter of their IDs fits.
LARGE_CORPUS_CONF = {**HUGE_DATA_CONF, BROADCAST_SETTING: "24"}

SYLLABLES = "ba ko mi ru sel tan vo zu pe li gor nash".split()


def words(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    """Generate random words of two to four syllables."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate a single line of space-separated :func:`words`."""
    return " ".join(words(rng, n_words, syllables))


# Null, empty, whitespace only, no letters, non-BMP characters, one very long word, and more words than fit in a chunk.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "12 ... \x00 !?",
    "😀 𝒳é ß İ",
    "x" * 300_000,
    generate_text(random.Random(0), 150_000),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples, or from plain texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns for ``names`` and for the column names that operators use internally."""
    internal_names = (
        "node",
        "parent",
        "payload",
        "count",
        "label",
        "numbers",
        "plan",
        "column_0",
        "dotted.name",
    )
    return df.withColumns({name: lit("extra") for name in (*internal_names, *names)})


def collect_by_doc_id(df: DataFrame, column: str | None = None) -> dict:
    """Collect ``df`` into a dict mapping each ``doc_id`` to its row, or to the value of ``column`` if given."""
    return {row.doc_id: row[column] if column else row for row in df.collect()}


def compute_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive relabelling."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels
