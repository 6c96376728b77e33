"""Tests for stored tables: version publishing, partition overwrites and incremental updates."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit
from stockweave.sources.files import Folder
from stockweave.sources.scratch import new_scratch_path, get_checkpoint_dir
from stockweave.sources.tables import Table
from tests.support import sort_rows, collect_sorted_rows

MONDAY = date(2026, 4, 6)
TUESDAY = date(2026, 4, 7)
WEDNESDAY = date(2026, 4, 8)
EXISTING_ROWS = [(1, MONDAY, 10), (2, TUESDAY, 20), (None, None, 30)]


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id int, day date, units bigint"
    )


@pytest.fixture
def table(spark, tmp_path, days):
    sales_table = Table(spark, str(tmp_path / "sales table"), ["day"])
    sales_table.replace(days(*EXISTING_ROWS), {"loaded": 1})
    return sales_table


def test_reading_unpublished_table_fails(target):
    assert not target.table("orders").exists()
    with pytest.raises(FileNotFoundError):
        target.read("orders")


def test_replace_overwrites_rows_with_snapshot_isolation(table, days):
    old_snapshot = table.read()
    table.replace(days((5, MONDAY, 1)))
    assert collect_sorted_rows(table.read()) == [(5, MONDAY, 1)]
    assert collect_sorted_rows(old_snapshot) == sort_rows(EXISTING_ROWS)
    assert table.progress() == {}


def test_empty_table_preserves_schema(table, days):
    table.replace(days())
    assert table.read().dtypes == days().dtypes
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(table, days):
    failing = days((5, MONDAY, 1), (6, TUESDAY, 0)).withColumn(
        "units", expr("1 div units")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing, {"loaded": 2})
    assert collect_sorted_rows(table.read()) == sort_rows(EXISTING_ROWS)
    assert table.progress() == {"loaded": 1}


def test_replace_partitions_does_not_rewrite_other_partitions(table, days):
    monday_dirs = table.folders([MONDAY])
    superseded_dirs = table.folders([TUESDAY, None])
    table.replace_partitions(days((3, TUESDAY, 5)), [TUESDAY, None], {"merged": "yes"})
    assert collect_sorted_rows(table.read()) == [(1, MONDAY, 10), (3, TUESDAY, 5)]
    assert table.folders([MONDAY]) == monday_dirs
    assert table.unused_folders() == superseded_dirs
    assert table.progress() == {"loaded": 1, "merged": "yes"}


def test_date_filter_prunes_partitions(table):
    # Corrupt the other partitions' files so the read fails if it opens them.
    for partition_dir in table.folders([TUESDAY, None]):
        for file in Path(partition_dir).glob("*.parquet"):
            file.write_bytes(b"not parquet")
    assert collect_sorted_rows(table.read().filter(col("day") <= MONDAY)) == [
        (1, MONDAY, 10)
    ]


def test_append_allows_new_columns_and_rejects_missing_columns(table, days):
    table.append(days((3, MONDAY, 1)).withColumn("note", lit("new")))
    assert collect_sorted_rows(table.read([MONDAY]), "id", "note") == [
        (1, None),
        (3, "new"),
    ]
    with pytest.raises(ValueError, match="note"):
        table.append(days((4, MONDAY, 1)))


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_progress(
    table, days
):
    table.append(days((3, MONDAY, 1), (4, None, 1)), {"batch_id": 4})
    rows = collect_sorted_rows(table.read())
    tuesday_dirs = table.folders([TUESDAY])
    for _ in range(2):
        table.compact()
        assert (
            collect_sorted_rows(table.read()),
            table.folders([TUESDAY]),
            len(table.folders()),
        ) == (rows, tuesday_dirs, 3)
        assert (table.version(), table.progress()) == (3, {"loaded": 1, "batch_id": 4})


def test_latest_version_is_found_without_directory_listing(spark, table, monkeypatch):
    manifest = Path(table.path, "_published/0000000001.json")
    for version in range(2, 1001):
        manifest.with_stem(f"{version:010d}").write_text(
            manifest.read_text().replace('"number": 1,', f'"number": {version},')
        )
    probed_names, original_has = [], Folder.has
    monkeypatch.delattr(Folder, "names")
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: probed_names.append(name) or original_has(folder, name),
    )

    reopened = Table(spark, table.path, ["day"])
    assert reopened.version() == 1000 and len(probed_names) < 40
    probed_names.clear()
    assert (
        collect_sorted_rows(reopened.read()) == sort_rows(EXISTING_ROWS)
        and len(probed_names) == 1
    )


def test_published_version_cannot_be_overwritten(spark, table):
    with pytest.raises(FileExistsError):
        Folder(spark, table.path).add_text("_published/0000000001.json", "{}")
    assert collect_sorted_rows(table.read()) == sort_rows(EXISTING_ROWS)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_high_cardinality_ids_fall_back_to_delta_encoding(spark, target, tmp_path):
    ids = spark.range(5_000_000_000, 5_000_200_000, numPartitions=1)
    assert target.replace("ids", ids).toArrow()["id"].equals(ids.toArrow()["id"])
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 20_000
