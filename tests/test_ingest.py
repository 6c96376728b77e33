"""Test CSV record parsing and file ingestion. All CSV data here, valid or malformed, is synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from stockweave.functions.csv_text import split_fields, parse_value
from stockweave.functions.text import clean_name
from stockweave.ingest.feeds import FEEDS
from stockweave.ingest.frames import align_and_union, clean_columns
from stockweave.ingest.records import RecordReader
from stockweave.sources import csv_records, schemas
from stockweave.sources.csv_files import Delivery
from tests.messy_tables import format_csv_line
from tests.support import frame, sort_rows, collect_sorted_rows

PARSE_CASES_BY_TYPE = {
    schemas.UNITS: {
        **{" 2 ": 2, "+3": 3, "-007.0": -7, str(2**63 - 1): 2**63 - 1},
        **dict.fromkeys(
            [str(2**63), "2.00", "1.5", "1e3", "2\n", "\t2", "٢", "two", "NA", " "]
        ),
    },
    schemas.MONEY: {
        **{
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            " 45 ": Decimal(45),
            "0." + "3" * 60: Decimal("0.33"),
        },
        **dict.fromkeys(
            ["9999999999.995", "9" * 50, "1e2", "₹45", "1,250.00", "-nan", "."]
        ),
    },
    schemas.DAY: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2026-02-29",
                "2026-4-1",
                "0000-01-01",
                "2026-04-01 00:00:00",
                "01/04/2026",
            ]
        ),
    },
    schemas.UTC_TIME: {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(
            [
                "2026-04-01",
                "2026-04-01 24:00:00",
                "2026-04-01 23:59:60",
                "2026-04-01 10:00:00Z",
            ]
        ),
    },
    schemas.TEXT: {
        " NA": " NA",
        " ": " ",
        "none": "none",
        **dict.fromkeys(["", "None", "#N/A N/A"]),
    },
}


def evaluate_expression(spark, build_expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", build_expression(col("text"))).collect())


def generate_edge_case_fields(rng, n_fields):
    characters = ["a", " ", ",", '"', "\n", "\\", "é", "#"]
    return [
        "".join(rng.choices(characters, k=rng.randrange(6))) for _ in range(n_fields)
    ]


def collect_csv_records(spark, input_dir, **options):
    records_df = Delivery.from_files(spark, str(input_dir), FEEDS, **options).records
    return collect_sorted_rows(records_df, "feed", "header_line", "record_text")


@pytest.mark.parametrize("data_type", PARSE_CASES_BY_TYPE, ids=str)
def test_parse_value_accepts_only_well_formed_in_range_values(spark, data_type):
    assert (
        evaluate_expression(
            spark,
            lambda text: parse_value(text, data_type),
            PARSE_CASES_BY_TYPE[data_type],
        )
        == PARSE_CASES_BY_TYPE[data_type]
    )


def test_clean_name_normalizes_headers_and_preserves_normalized_names(spark):
    expected_names = {
        " Store-ID ": "store_id",
        "store_id": "store_id",
        "_Pack__Size": "pack_size",
        "Café 2": "caf_2",
        "₹": "",
    }
    assert evaluate_expression(spark, clean_name, expected_names) == expected_names


def test_dataframe_schemas_are_normalized_and_aligned_like_csv_feeds(spark):
    week1_df = clean_columns(
        spark.createDataFrame([("app", 1)], ["Sales.Channel", " Order ID "])
    )
    week2_df = clean_columns(spark.createDataFrame([(2, 5)], ["order_id", "Price (₹)"]))
    union_df = align_and_union(week1_df, week2_df)
    assert union_df.dtypes == [
        ("order_id", "bigint"),
        ("price", "bigint"),
        ("promo", "string"),
    ]
    assert collect_sorted_rows(union_df) == [(1, None, None), (2, 5, None)]
    with pytest.raises(ValueError, match="'store_id'"):
        clean_columns(spark.createDataFrame([(1, 1)], ["Store ID", "store_id"]))


def test_csv_round_trip_preserves_fields(spark):
    rng = Random(1)
    records = [
        generate_edge_case_fields(rng, rng.randint(1, 5)) for _ in range(500)
    ] + [['x",' * 100_000, "end"]]
    expected = {format_csv_line(fields): fields for fields in records}
    assert evaluate_expression(spark, split_fields, expected) == expected


def test_weekly_feed_schemas_are_aligned_and_parse_errors_are_classified(spark):
    week1_metadata = ("orders_week1", "a", "Channel, Order ID ,Quantity")
    week2_metadata = ("orders_week2", "b", "order_id,Promo!,quantity")
    raw_records = [
        (*week1_metadata, "app,1,2"),
        (*week2_metadata, "2,Flash ,3"),
        (*week2_metadata, "3"),
        (*week2_metadata, "4,,1.5"),
        (*week2_metadata, "5,,1,"),
        ("orders_week2", "c", "Order ID,order_id", "6,6"),
    ]
    records_df = frame(
        spark,
        "csv_records",
        [(n, *record) for n, record in enumerate(raw_records, start=1)],
    )
    reader = RecordReader(Delivery.from_records(records_df))

    orders_df = reader.rows("stg_orders")
    assert orders_df.columns == schemas.ORDER_LINE.names
    assert collect_sorted_rows(orders_df, "order_id", "quantity", "promo") == [
        (1, 2, None),
        (2, 3, "Flash "),
        (3, None, None),
        (4, None, None),
    ]
    assert collect_sorted_rows(
        reader.faults(), "record_text", "problem", "refused"
    ) == [
        ("3", "too_few_fields", 0),
        ("4,,1.5", "bad_value", 0),
        ("5,,1,", "too_many_fields", 1),
        ("6,6", "header_clash", 1),
    ]


def test_files_are_discovered_by_feed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "april [1]" / "orders_week2").mkdir(parents=True)
    (tmp_path / "april [1]" / "orders_week2" / "part 1+2%.csv").write_text("B,A\n2,1")
    (tmp_path / "orders_week1.csv").write_bytes(
        '\ufeff"A",B\r\n 1 ,"x,""y"""\r\n\r\n"A",B\r\n#3,\\\r\n'.encode()
    )
    (tmp_path / "sku_master_0007.csv.gz").write_bytes(gzip.compress(b"\nC\n3\n"))
    (tmp_path / "store_master.csv").write_text("only,a,header\n")
    (tmp_path / "inventory_snapshots.csv").write_text("")
    for unrelated_file in ("store_master_live.csv", "orders_week10.csv", "notes.txt"):
        (tmp_path / unrelated_file).write_text("A\n9\n")

    assert collect_csv_records(spark, tmp_path) == [
        ("orders_week1", '"A",B', ' 1 ,"x,""y"""'),
        ("orders_week1", '"A",B', '"A",B'),
        ("orders_week1", '"A",B', "#3,\\"),
        ("orders_week2", "B,A", "2,1"),
        ("sku_master", "C", "3"),
    ]


@pytest.mark.parametrize(
    "whole_file_bytes", [10**9, 0], ids=["small file", "large file"]
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_multiline_records_are_read_verbatim(
    spark, tmp_path, line_end, whole_file_bytes
):
    rng = Random(2)
    texts = [
        format_csv_line([str(n), *generate_edge_case_fields(rng, 2)])
        for n in range(2000)
    ]
    texts += [
        '1,"a\r\nb\n\nc",z',
        '2,5" nail,z',
        f'3,"{"long, " * 5000}\n",z',
        "4",
        "\\",
    ]
    (tmp_path / "sku_master.csv").write_bytes(
        line_end.join(["id,name,category", *texts]).encode()
    )
    expected = sort_rows(("sku_master", "id,name,category", text) for text in texts)
    assert (
        collect_csv_records(spark, tmp_path, whole_file_bytes=whole_file_bytes)
        == expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_large_multiline_file_is_split_across_partitions(
    spark, tmp_path, configure, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = Random(3)
    texts = [
        format_csv_line(generate_edge_case_fields(rng, 3)) for _ in range(2000)
    ] + [format_csv_line(["1", "a\r\n\n" * 3000, "z"])]
    (tmp_path / "sku_master.csv").write_bytes(
        line_end.join(["\ufeffid,name,category", "", *texts, ""]).encode()
    )

    records_df = Delivery.from_files(
        spark, str(tmp_path), FEEDS, whole_file_bytes=0
    ).records
    assert records_df.select(spark_partition_id()).distinct().count() >= 4
    assert collect_sorted_rows(records_df, "header_line", "record_text") == sort_rows(
        ("id,name,category", text) for text in texts
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [10**9, 0], ids=["small file", "large file"]
)
def test_parsing_rules_are_consistent_across_files(spark, tmp_path, whole_file_bytes):
    single_line_records = [
        '"3"',
        '""',
        "1,x\uffffy,z",
        '\0a,"b"',
        "\ufeff#,\\",
        '2,5" nail',
        "a,b",
    ]
    records_by_case = {
        "plain": single_line_records,
        "long": [*single_line_records, '4,"x\n \n",y', '5,"\n","\n"'],
        "unclosed": ['1,"never closed', "2,x"],
        "stray": ['1,"stray', "2,x", '3,"well\nformed"', '4,"stray', '5,"a,b"'],
        "return": ['1,"x\ry"', "2,z"],
    }
    for file_index, (name, texts) in enumerate(records_by_case.items()):
        lines = ["\ufeff  ", "", name, *texts[:1], " \t", *texts[1:]]
        (tmp_path / f"sku_master_{file_index}.csv").write_bytes(
            ("\r" if name == "return" else "\n").join(lines).encode()
        )
    expected = sort_rows(
        ("sku_master", name, text)
        for name, texts in records_by_case.items()
        for text in texts
    )
    assert (
        collect_csv_records(spark, tmp_path, whole_file_bytes=whole_file_bytes)
        == expected
    )


def test_small_and_large_file_readers_match_on_random_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 3)
    (tmp_path / "sku_master.csv").write_bytes(
        ("a,b\n" + "".join(Random(4).choices('"",,a \n\n\r', k=20_000))).encode()
    )
    assert collect_csv_records(spark, tmp_path) == collect_csv_records(
        spark, tmp_path, whole_file_bytes=0
    )


def test_large_file_with_unmatched_quote_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2048"})
    texts = ['0,"stray', *(f"{n},plain" for n in range(1, 2000)), '2000,"well\nformed"']
    (tmp_path / "sku_master.csv").write_text("\n".join(["id,name", *texts]))
    records_df = Delivery.from_files(
        spark, str(tmp_path), FEEDS, whole_file_bytes=0
    ).records
    rows = collect_sorted_rows(records_df.select("record_text", spark_partition_id()))
    assert [text for text, _ in rows] == sorted(texts) and len(
        {partition_id for _, partition_id in rows}
    ) > 8


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    texts = [f'{n},"a,b"' for n in range(5000)]
    (tmp_path / "orders_week1.csv").write_text("\n".join(["id,promo", *texts]))

    records_df = Delivery.from_files(spark, str(tmp_path), FEEDS).records
    assert records_df.select(spark_partition_id()).distinct().count() > 10
    assert collect_sorted_rows(records_df, "header_line", "record_text") == sort_rows(
        ("id,promo", text) for text in texts
    )
