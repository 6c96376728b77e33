"""Tests for materializing intermediate tables and joining findings to the corpus."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from stockweave.llm.workspace import (
    BROADCAST_SETTING,
    temporary_workspace,
    join_findings,
)
from stockweave.operators.joins import null_safe_lookup
from tests.support import HUGE_DATA_CONF, collect_sorted_rows

UNCOALESCED_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "10",
}


def test_store_coalesces_output_files_only_for_small_inputs(spark, configure):
    configure(UNCOALESCED_SHUFFLE_CONF)
    with temporary_workspace(spark) as workspace:
        small_df, large_df = (
            workspace.store(spark.range(n_rows).groupBy(col("id") % 500).count())
            for n_rows in (1000, 2_000_000)
        )
        assert (len(small_df.inputFiles()), len(large_df.inputFiles())) == (1, 10)
        assert sorted(collect_sorted_rows(small_df)) == [(key, 2) for key in range(500)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "limit",
    ["100000", "4000", "480", "0"],
    ids=["findings", "hashes", "filter", "nothing"],
)
def test_join_findings_matches_direct_join_at_any_broadcast_limit(
    spark, configure, limit, how
):
    configure({**HUGE_DATA_CONF, BROADCAST_SETTING: limit})
    corpus_df = spark.range(3000).selectExpr(
        "int(nullif(id % 2000, 0)) AS doc_id", "id AS _hash"
    )
    findings_df = spark.range(0, 2200, 10).selectExpr(
        "nullif(id, 0) AS doc_id", "id AS finding"
    )
    join = partial(null_safe_lookup, on=["doc_id"], how=how)
    assert collect_sorted_rows(
        join_findings(corpus_df, findings_df, "doc_id", join)
    ) == collect_sorted_rows(join(corpus_df, findings_df))
