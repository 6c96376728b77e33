"""Tests for ZIP-packaged web archives: round trips, third-party packages and simulated corruption."""

import gzip
import io
import json
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from stockweave.llm import zip_directory
from stockweave.llm.web_archives import (
    list_packages,
    locate_records,
    read_records,
    resolve_revisits,
    write_packages,
)
from tests.llm.support import (
    HUGE_CORPUS_CONF,
    LARGE_CORPUS_CONF,
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2026-04-14T00:00:00Z"


def read_packages(packages_df, **options):
    return resolve_revisits(read_records(locate_records(packages_df), **options))


@pytest.mark.parametrize("settings", [{}, LARGE_CORPUS_CONF, HUGE_CORPUS_CONF])
def test_round_trip_with_revisits(spark, configure, tmp_path, settings):
    configure(settings)
    large_html = "é" * 50
    small_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    page_ids = [9, 3, 3, 7, None, 4, 5, 6, *range(20, 27)]
    pages = list(
        zip(
            page_ids,
            [large_html] * 5
            + [small_html, small_html, warc_like_html, *EDGE_CASE_TEXTS],
        )
    )
    pages_df = spark.createDataFrame(
        [(page_id, f"http://example.com/{page_id}", html) for page_id, html in pages],
        PAGES_SCHEMA,
    )
    packages_df = write_packages(
        add_conflicting_columns(pages_df, "digest", "original"),
        f"{tmp_path}/a b",
        DATE,
        package_bytes=900,
    )

    records_df = read_packages(packages_df, split_bytes=100_000)
    expected_payloads = sort_rows(
        (page_id, f"http://example.com/{page_id}", (html or "").encode())
        for page_id, html in pages
    )
    assert (
        collect_sorted_rows(records_df, "page_id", "url", "payload")
        == expected_payloads
    )
    expected_types = sort_rows(
        (
            (page_id, "revisit", 3)
            if page_id in (9, 7, None)
            else (page_id, "response", None)
        )
        for page_id in page_ids
    )
    assert (
        collect_sorted_rows(records_df, "page_id", "record_type", "original_page_id")
        == expected_types
    )
    assert list_packages(spark, str(tmp_path)).count() == packages_df.count() > 4


def test_packages_use_standard_zip_and_gzip_formats(spark, tmp_path):
    pages = [
        (1, None, "one"),
        (2, "http://example.com/a b\r\nWARC-Type: other", "two"),
        (3, "", "three"),
    ]
    packages_df = write_packages(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1), tmp_path.as_uri(), DATE
    )
    with zipfile.ZipFile(next(tmp_path.iterdir())) as package:
        assert package.testzip() is None
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"WARC/1.1\r\nWARC-Type: response\r\n"
            )
            == 3
        )
    urls = collect_sorted_rows(read_packages(packages_df), "page_id", "url")
    assert urls == [
        (1, None),
        (2, "http://example.com/a%20b%0D%0AWARC-Type:%20other"),
        (3, ""),
    ]


def write_third_party_package(path, compression=zipfile.ZIP_STORED):
    index_lines = []
    with zipfile.ZipFile(path, "w") as package:
        for name, compress in (
            ("first.warc", bytes),
            ("second.warc.gz", gzip.compress),
        ):
            header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n\turn:{name}\r\nContent-Length: 4\r\n\r\n"
            record = compress(header.encode() + b"body\r\n\r\n")
            package.writestr(f"archive/{name}", b"never read" + record, compression)
            index_lines.append(
                f"key 2026 {json.dumps({'filename': name, 'offset': '10', 'length': len(record)})}\n"
            )
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(line.encode()) for line in index_lines),
        )


def test_reads_third_party_zip64_package(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    write_third_party_package(tmp_path / "other crawl.zip")
    records_df = read_packages(list_packages(spark, str(tmp_path)))
    assert collect_sorted_rows(records_df, "url", "payload") == [
        ("urn:first.warc", b"body"),
        ("urn:second.warc.gz", b"body"),
    ]


def test_unsupported_range_read_error_includes_package_name(spark, tmp_path):
    write_third_party_package(tmp_path / "deflated.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="deflated.wacz: range reads need"):
        locate_records(list_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("zip64_limit", [2**31, 4000, 20])
def test_zip_directory_matches_stdlib_zipfile(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "größe": random.Random(1).randbytes(3000),
        "empty": b"",
        "long": b"ab" * 10**6,
        "last": b"PK\x05\x06",
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = (
            b"PK\x05\x06 is a signature, but here it is only part of the comment"
        )
        for i, (name, content) in enumerate(contents.items()):
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if i % 2 else zipfile.ZIP_STORED
            )
    reader = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(zip_directory.content(reader, member))
        for member in zip_directory.list_members(reader)
    } == contents
    for corrupt_bytes in (
        b"",
        buffer.getvalue()[:-70],
        buffer.getvalue().replace(b"PK\x01\x02", b"PK??"),
    ):
        with pytest.raises(ValueError, match="ZIP directory"):
            zip_directory.list_members(pa.BufferReader(corrupt_bytes))


def test_empty_table(spark, tmp_path):
    assert (
        read_packages(
            write_packages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), DATE)
        ).collect()
        == []
    )
