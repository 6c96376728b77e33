"""Read and write web pages as ZIP-packaged WARC archives with a WACZ-style layout.

A package contains WARC files as stored (uncompressed) members, plus CDXJ indexes of their records.
The reader locates both through the ZIP central directory and parses the indexes into a table of byte ranges.
Spark partitions those ranges, so any number of tasks can read one package in parallel without extracting it.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockweave.llm import warc, zip_directory
from stockweave.llm.task_files import file_system
from stockweave.llm.texts import map_batches
from stockweave.llm.workspace import stored, temporary_workspace, join_findings
from stockweave.operators.joins import lookup, null_safe_lookup
from stockweave.operators.rows import first_per_key

PACKAGE_BYTES = 256 * 1024**2
SPLIT_BYTES = 8 * 1024**2

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Cap the record count because each package's index is sorted in memory.
_RECORDS_PER_PACKAGE = 200_000
_BATCH_ROWS, _BATCH_BYTES = 10_000, 8 * 1024**2
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "declared_digest string, refers_to string, payload binary"
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    date: str,
    min_revisit_bytes: int = 100,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to ``output_dir`` and return each package's ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the others become revisit records that reference it. Null HTML is written as an
    empty payload, pages with a null id are never referenced, and duplicate rows produce duplicate
    records. ``date`` is the capture timestamp, such as ``2026-04-14T00:00:00Z``.

    Each task attempt writes to unique file names. Failed attempts may leave orphaned packages in the
    directory, so read from the returned paths, which exclude them.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    digest = concat(lit("sha256:"), sha2(payload, 256)).alias("digest")
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        digest,
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_build_record(date, *row) for row in _iter_rows(batches))
        for first_record in records:
            path = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            _write_package(path, chain([first_record], records), package_bytes)
            yield pa.record_batch({"path": [path]})

    with temporary_workspace(pages.sparkSession) as workspace:
        digests = workspace.store(
            pages.where(F.length("payload") >= min_revisit_bytes).select(
                "page_id", "digest"
            )
        )
        originals = (
            digests.groupBy("digest").agg(F.min("page_id").alias("original")).dropna()
        )
        revisits = (
            lookup(digests, originals, ["digest"], "inner")
            .where("NOT page_id <=> original")
            .distinct()
        )
        join_fn = partial(null_safe_lookup, on=["page_id", "digest"])
        annotated_pages = join_findings(
            pages, workspace.store(revisits), "page_id", join_fn
        )
        return stored(map_batches(annotated_pages, write_partition, "path string"))


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.wacz`` and ``.zip`` file under ``input_dir``."""
    options = {"pathGlobFilter": "*.{wacz,zip}", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile")
        .options(**options)
        .load(input_dir)
        .select("path")
    )


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the ``path``, ``offset`` within the package and ``length`` of every indexed record in ``packages``.

    If a package is corrupt, has no index or applies ZIP compression to its WARC files, the job fails
    with an error that names the package.
    """

    def read_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (path,) in _iter_rows(batches):
            with _open_package(path) as file:
                yield from (
                    (path, offset, length)
                    for offset, length in _read_index_ranges(file)
                )

    return _map_partitions(
        packages.select("path").dropna().distinct(),
        read_indexes,
        "path string, offset long, length long",
    )


def read_records(locations: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records at any subset of the locations from :func:`locate_records`, with ``warc.Record`` fields."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[warc.Record]:
        for path, ranges in groupby(_iter_rows(batches), itemgetter(0)):
            with _open_package(path) as file:
                yield from (
                    warc.decode(file.read_at(length, offset))
                    for _, offset, length in ranges
                )

    # Location rows are much smaller than their records, so derive the partition count from the record lengths.
    locations = stored(locations.select("path", "offset", "length"))
    n_splits = 1 + (locations.agg(F.sum("length")).first()[0] or 0) // split_bytes
    splits = locations.repartitionByRange(
        n_splits, "path", "offset"
    ).sortWithinPartitions("path", "offset")
    return _map_partitions(splits, read_partition, _RECORD_SCHEMA)


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_columns`` and ``original_page_id`` from the response it references.

    These columns are null if the response is missing from ``records``. The input is scanned twice.
    """
    is_revisit = col("record_type") == warc.REVISIT
    responses = first_per_key(
        records.where(~is_revisit), ["record_id"], [asc_nulls_last("page_id")]
    )
    originals = responses.select(
        "record_id", struct("page_id", *inherited_columns)
    ).toDF("refers_to", "_original")
    original = col("_original")
    filled_columns = {
        name: when(is_revisit, original[name]).otherwise(col(name))
        for name in inherited_columns
    }
    resolved = lookup(records, originals, ["refers_to"])
    return resolved.withColumns(
        {**filled_columns, "original_page_id": original["page_id"]}
    ).drop("_original")


def _build_record(
    date: str,
    page_id: int,
    url: str,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> warc.Record:
    response = warc.Record(
        warc.record_id(page_id, digest),
        warc.RESPONSE,
        page_id,
        url,
        date,
        digest,
        None,
        payload,
    )
    if original_id is None:
        return response
    return response._replace(
        record_type=warc.REVISIT,
        refers_to=warc.record_id(original_id, digest),
        payload=None,
    )


def _write_package(
    path: str, records: Iterator[warc.Record], package_bytes: int
) -> None:
    """Consume ``records`` until the package is full, writing to a temporary file that is renamed on completion."""
    fs, path = file_system(path)
    fs.create_dir(posixpath.dirname(path))
    index_lines, n_bytes, checksum = [], 0, hashlib.sha256()
    with fs.open_output_stream(
        f"{path}.open", buffer_size=1024**2
    ) as sink, zipfile.ZipFile(sink, "w") as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for record in records:
                data = warc.encode(record)
                index_lines.append(
                    warc.format_index_line(
                        record, posixpath.basename(_ARCHIVE), n_bytes, len(data)
                    )
                )
                n_bytes += archive.write(data)
                checksum.update(data)
                if n_bytes >= package_bytes or len(index_lines) >= _RECORDS_PER_PACKAGE:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED)
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
            for name, digest, size in (
                (_ARCHIVE, checksum, n_bytes),
                (_INDEX, hashlib.sha256(index), len(index)),
            )
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    fs.move(f"{path}.open", path)


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = file_system(path)
    try:
        with fs.open_input_file(fs_path) as file:
            yield file
    except (ValueError, LookupError, EOFError, OSError, zlib.error) as error:
        raise ValueError(f"cannot read {path}: {error}") from error


def _read_index_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    members = zip_directory.list_members(file)
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    archives = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    if not indexes or any(member.method != zip_directory.STORED for member in archives):
        raise ValueError(
            "range reads need an index, and WARC files that are stored without ZIP compression"
        )
    data_offsets = {
        posixpath.basename(member.name): zip_directory.data_offset(file, member)
        for member in archives
    }
    for index in indexes:
        chunks = zip_directory.content(file, index)
        for line in _iter_lines(
            _decompress_gzip(chunks) if index.name.endswith(".gz") else chunks
        ):
            if line.strip() and not line.startswith(b"!meta "):
                name, offset, length = warc.parse_index_line(line)
                yield data_offsets[posixpath.basename(name)] + offset, length


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(*batch.slice(start, 256).to_pydict().values())


def _map_partitions(
    df: DataFrame, partition_fn: Callable[..., Iterable[tuple]], columns: str
) -> DataFrame:
    """Apply ``partition_fn`` to each partition and emit its tuples in Arrow batches of bounded size."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in partition_fn(batches):
            buffer.append(row)
            n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
            if len(buffer) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    return df.mapInArrow(process_partition, columns)
