"""Test that large, loosely connected neighbourhoods are split without losing any candidate pairs."""

import random
from collections import defaultdict

from stockweave.llm.jaccard import cluster_near_duplicates
from stockweave.llm.linking import BLOCK_ROWS_SETTING, split_large_neighbourhoods
from stockweave.llm.workspace import Workspace
from tests.llm.support import collect_by_doc_id, documents, words


def process_single_neighbourhood(spark, buckets):
    """Run the splitter on one neighbourhood containing every node in ``buckets`` and return the resulting groups."""
    rows = [
        (node, bucket_id) for bucket_id, bucket in enumerate(buckets) for node in bucket
    ]
    members_df = spark.createDataFrame(
        [(node, 0) for node in set().union(*buckets)], "node long, neighbourhood long"
    )
    nodes_by_neighbourhood = defaultdict(list)
    for row in split_large_neighbourhoods(
        members_df,
        spark.createDataFrame(rows, "node long, bucket long"),
        Workspace(spark),
    ).collect():
        nodes_by_neighbourhood[row.neighbourhood].append(row.node)
    return sorted(map(sorted, nodes_by_neighbourhood.values()))


def test_keeps_dense_cluster_and_splits_attached_chain_into_pairs(spark, configure):
    configure({BLOCK_ROWS_SETTING: "20"})
    cluster_buckets = [range(90), range(10, 100), range(0, 100, 2), [3, 97], [150]]
    chain_buckets = [[i, i + 1] for i in range(99, 200)]
    assert process_single_neighbourhood(spark, cluster_buckets + chain_buckets) == [
        list(range(100)),
        *chain_buckets,
    ]


def test_neighbourhood_within_block_size_is_not_split(spark):
    assert process_single_neighbourhood(spark, [[i, i + 1] for i in range(30)]) == [
        list(range(31))
    ]


def test_finds_near_duplicates_in_long_chain_of_overlapping_excerpts(spark):
    source_words = words(random.Random(1), 16_100)
    n_excerpts = 2000
    # Adjacent excerpts are 85% similar, so they form candidate pairs but fall below the similarity threshold.
    excerpts = [" ".join(source_words[8 * i : 8 * i + 100]) for i in range(n_excerpts)]
    duplicated_ids = range(0, n_excerpts, 50)
    docs_df = documents(
        spark, excerpts + [f"{excerpts[i]} end" for i in duplicated_ids]
    )
    assert collect_by_doc_id(
        cluster_near_duplicates(docs_df, 0.9, 3), "component_id"
    ) == dict(enumerate([*range(n_excerpts), *duplicated_ids]))
