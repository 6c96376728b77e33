"""Direct file access from Spark tasks through Arrow file systems: mounted directories, HDFS, S3 and GCS."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame

from stockweave.llm.workspace import fits_corpus_broadcast, stored


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def side_input(df: DataFrame) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Return a function that any task can call to iterate over all of ``df`` in record batches.

    Data within the broadcast size limit is serialized with the tasks. Larger data is streamed from shared storage.
    """
    if fits_corpus_broadcast(df):
        table = df.toArrow()
        return lambda: table.to_batches()
    paths = [unquote(uri) for uri in stored(df).inputFiles()]

    def stream_batches() -> Iterator[pa.RecordBatch]:
        for filesystem, path in map(file_system, paths):
            with parquet.ParquetFile(path, filesystem=filesystem) as file:
                yield from file.iter_batches(batch_size=4096)

    return stream_batches
