"""Tests that jobs limit task sizes and avoid unnecessary shuffle and write overhead."""

import pytest
from pyspark.sql import DataFrameWriter

from stockweave.defaults import RUN_TIME
from stockweave.models import queries as models
from stockweave.models.star import LIVE_MODELS, Model
from stockweave.operators import frequent_pairs
from stockweave.plans.live_build import build_star
from stockweave.plans.steps import run_concurrently
from stockweave.quality.queries import check_primary_keys
from stockweave.sources.task_sizes import (
    TASK_BYTES_SETTING,
    bounded_tasks,
    parse_byte_size,
)
from stockweave.streaming.lines import append_first_copies, append_lines
from tests.support import collect_sorted_rows, write_tables

READ = "spark.sql.files.maxPartitionBytes"
SHUFFLE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    lines = [
        (n, f"2026-04-0{1 + n % 3}T10:00", n % 5, n * 7919, 1, "2.50")
        for n in range(30_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("staged"), stg_orders=[*lines, lines[1]]
    )


@pytest.fixture
def widest_stage(spark, request):
    """Yield a function that returns the maximum task count across this test's stages."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = request.node.name

    def get_max_task_count():
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return max(
            info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )

    context.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    context.setLocalProperty("spark.jobGroup.id", None)


def test_bounded_tasks_only_lowers_limits_and_restores_them_on_failure(
    spark, configure
):
    configure({SHUFFLE: "1m"})
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), bounded_tasks(spark):
        assert [parse_byte_size(spark.conf.get(name)) for name in (READ, SHUFFLE)] == [
            16 * 1024**2,
            1024**2,
        ]
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_primary_key_check_splits_input_into_bounded_tasks(
    spark, staged, configure, widest_stage
):
    configure({TASK_BYTES_SETTING: "16k"})
    assert collect_sorted_rows(check_primary_keys(spark, staged)) == [
        ("order_lines", "1__7919", 2, "repeated_key")
    ]
    assert widest_stage() > 20


def test_reports_use_bounded_tasks_and_zstd_compression(spark, target):
    assert run_concurrently(
        spark, ["report"], lambda name: parse_byte_size(spark.conf.get(READ))
    ) == {"report": 16 * 1024**2}
    assert {
        file.split(".")[-2]
        for file in target.replace("report", spark.range(9)).inputFiles()
    } == {"zstd"}


@pytest.fixture
def last_written_plan(monkeypatch, capsys):
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: written_dfs.append(df) or original_init(writer, df),
    )

    def explain():
        written_dfs[-1].explain()
        return capsys.readouterr().out

    return explain


def test_closing_inventory_write_shuffles_once(spark, staged, last_written_plan):
    models.closing_inv_snapshot(spark, staged)
    assert last_written_plan().count("Exchange") == 1


def get_last_write_plan(spark):
    """Return the physical plan of the latest write, including operators inserted by Spark."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription()
        for n in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan)


def test_order_lines_write_avoids_sort_regardless_of_session_config(
    spark, staged, configure
):
    configure({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    assert models.order_lines(spark, staged).count() == 30_001
    assert "Sort" not in get_last_write_plan(spark)


def test_catalog_tables_read_zstd_files(spark, staged, target):
    target.register("compact_tables")
    build_star(spark, staged, target.path, RUN_TIME, models=LIVE_MODELS[2:3])
    lines_df = spark.table("compact_tables.order_lines")
    assert lines_df.count() == 30_001 and {
        file.split(".")[-2] for file in lines_df.inputFiles()
    } == {"zstd"}


def test_task_size_limits_apply_to_entire_build(spark, staged, target):
    observed_limits = []

    def build(df, run_time):
        observed_limits.append(parse_byte_size(spark.conf.get(READ)))
        return df

    stores_model = Model("stores", "stg_store_master", build, key=("store_id",))
    build_star(spark, staged, target.path, RUN_TIME, resume=True, models=[stores_model])
    assert observed_limits == [16 * 1024**2]


@pytest.mark.parametrize("limit", ["10m", "1k"])
def test_infrequent_pairs_are_pruned_before_joins(spark, configure, monkeypatch, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    baskets = [
        range(100),
        [1, 50],
        [1, 50],
        *[[700, 900]] * 3,
        *[range(n, n + 10) for n in range(0, 500, 10)],
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    join_inputs = []
    original_describe = frequent_pairs._describe_both
    monkeypatch.setattr(
        frequent_pairs,
        "_describe_both",
        lambda *args: join_inputs.append(args[0]) or original_describe(*args),
    )
    pairs_df = frequent_pairs.frequent_pairs(
        spark.createDataFrame(rows, "basket long, item long"), 3
    )
    assert collect_sorted_rows(pairs_df, "item_a", "item_b", "n_both") == [
        (1, 50, 3),
        (700, 900, 3),
    ]
    assert join_inputs[0].count() < 10
