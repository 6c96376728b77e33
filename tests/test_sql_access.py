"""Tests for SQL access to stored tables through catalog views and user-defined SQL models."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from stockweave.cli import main
from stockweave.plans.steps import StepFailed
from stockweave.sources.tables import Namespace
from tests.support import assert_matches_sql, collect_sorted_rows

MONDAY = date(2026, 4, 6)
TUESDAY = date(2026, 4, 7)


def test_views_match_published_tables(spark, target):
    def make_lines(*rows):
        return spark.createDataFrame(list(rows), "order_date_ist date, id string")

    table = target.table("order_lines")
    table.replace(
        make_lines((MONDAY, "kept"), (TUESDAY, "replaced"), (None, "undated"))
    )
    table.replace_partitions(make_lines((TUESDAY, "new")), [TUESDAY])
    table.append(make_lines((None, "appended")).withColumn("origin", lit("delivery")))
    target.replace("orders", make_lines())
    target.replace("dim_store", spark.range(3))
    main(["register", target.path, "shop"], spark)

    for name in ("order_lines", "orders", "dim_store"):
        view = spark.table(f"shop.{name}")
        stored = target.read(name)
        assert (view.dtypes, collect_sorted_rows(view)) == (
            stored.dtypes,
            collect_sorted_rows(stored),
        )

    Namespace(spark, target.path).replace("dim_store", spark.range(1))
    assert spark.table("shop.dim_store").count() == 1


def test_job_registers_tables_and_warns_if_catalog_is_not_persistent(
    spark, messy_dir, target, caplog
):
    main(["refresh-sales", messy_dir, target.path, "--database", "sales"], spark)
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM sales.daily_sales")
    ) == collect_sorted_rows(target.read("daily_sales"))
    assert "the names in sales last only for this session" in caplog.text


def test_sql_models_read_upstream_models_and_stop_on_first_failure(
    spark, messy_dir, tmp_path, target
):
    models = {
        "units": "SELECT store_id, sum(quantity) AS units FROM stg_orders GROUP BY ALL;",
        "busiest": "SELECT max(units) AS most FROM units",
        "misspelled": "SELECT untis FROM units",
        "never_reached": "SELECT * FROM units",
    }
    for name, query in models.items():
        (tmp_path / f"{name}.sql").write_text(query)

    with pytest.raises(StepFailed, match="misspelled.sql"):
        main(
            [
                "sql",
                messy_dir,
                target.path,
                *[str(tmp_path / f"{name}.sql") for name in models],
            ],
            spark,
        )
    assert target.published() == ["busiest", "units"]
    reference_sql = "SELECT sum(quantity)::BIGINT AS most FROM stg_orders GROUP BY store_id ORDER BY most DESC LIMIT 1"
    assert_matches_sql(target.read("busiest"), messy_dir, reference_sql)
