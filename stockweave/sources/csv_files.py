"""Read a delivery of CSV files as raw records, each paired with its source file's header line.

Spark's CSV reader applies one header to all files and discards the raw text of a record after
parsing. Here headers vary between files and malformed records must be preserved verbatim, so this
stage only splits files into records.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from stockweave.functions.csv_text import ends_inside_quotes, is_blank
from stockweave.operators.rows import literal_rows, union_all
from stockweave.sources.csv_records import (
    large_file_records,
    single_line_records,
    small_file_records,
)
from stockweave.sources.files import escape_glob_path

# Maximum size at which a file with multiline fields is read whole by a single task.
WHOLE_FILE_BYTES = 16 * 1024**2

_RECORD_COLUMNS = ("feed", "file_name", "header_line", "record_text")
_FILE_HEADER_SCHEMA = "file_path string, header_line string"


@dataclass(frozen=True)
class Delivery:
    """Raw CSV data.

    Attributes:
        records: ``feed``, ``file_name``, ``header_line`` and ``record_text`` of each data record.
        headers: the distinct ``header_line`` values of the records.
        listed_feeds: the feeds that have a file with at least a header, if the delivery was read from files.
    """

    records: DataFrame
    headers: DataFrame
    listed_feeds: frozenset[str] | None = None

    @classmethod
    def from_records(cls, records: DataFrame) -> Delivery:
        """Create a delivery from data that is already split into records."""
        return cls(records, records.select("header_line").distinct())

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        input_dir: str,
        feeds: Collection[str],
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> Delivery:
        """Recursively read the files of ``feeds`` under ``input_dir``, ignoring all other files.

        A file belongs to a feed if its name or its parent directory's name matches the feed, with an optional
        numeric suffix: ``sku_master.csv``, ``sku_master_0007.csv.gz`` or ``sku_master/part-3.csv``.
        """
        feed_pattern = re.compile(
            rf"[/=]({'|'.join(map(re.escape, feeds))})(?:[_-]\d+)*(?:\.[^/]*|/[^/]+)\Z"
        )
        file_uris = spark.read.text(input_dir, recursiveFileLookup=True).inputFiles()
        feed_paths = [
            escape_glob_path(uri) for uri in file_uris if feed_pattern.search(uri)
        ]
        # Safe to collect: one row per file, no more than Spark's own file listing holds.
        files = (
            sorted(_inspect_files(spark, feed_paths).collect()) if feed_paths else []
        )

        path_groups = defaultdict(list)
        for file in files:
            feed = feed_pattern.search(file.file_path)[1]
            path_groups[feed, _select_reader(file, whole_file_bytes)].append(
                escape_glob_path(file.file_path)
            )
        if not path_groups:
            return cls.from_records(
                spark.range(0).select([lit("").alias(name) for name in _RECORD_COLUMNS])
            )

        feed_dfs = [
            reader(spark, paths).withColumn("feed", lit(feed))
            for (feed, reader), paths in path_groups.items()
        ]
        file_headers = literal_rows(
            spark,
            [(file.file_path, file.header) for file in files],
            _FILE_HEADER_SCHEMA,
        )
        headers = literal_rows(
            spark, sorted({(file.header,) for file in files}), "header_line string"
        )
        records = (
            union_all(feed_dfs)
            .join(file_headers, "file_path", "left")
            .select(*_RECORD_COLUMNS)
        )
        return cls(records, headers, frozenset(feed for feed, _ in path_groups))

    def lacks(self, feeds: Collection[str]) -> list[str]:
        """Return the ``feeds`` that are missing from the delivery, in alphabetical order."""
        if self.listed_feeds is not None:
            return sorted(set(feeds) - self.listed_feeds)
        present_feeds = (
            self.records.filter(col("feed").isin(*feeds))
            .select("feed")
            .distinct()
            .collect()
        )
        return sorted(set(feeds) - {row.feed for row in present_feeds})


def _select_reader(
    file: Row, whole_file_bytes: int
) -> Callable[[SparkSession, list[str]], DataFrame]:
    """Return the cheapest reader that supports the file; all readers produce the same records."""
    if file.header_spans_lines:
        raise ValueError(
            f"the header of {unquote(file.file_path)} does not end on its first line"
        )
    if not file.spans_lines:
        return single_line_records
    return (
        small_file_records if file.file_size <= whole_file_bytes else large_file_records
    )


def _inspect_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per non-blank file, with its ``header`` and a ``spans_lines`` flag for multiline fields."""
    line = col("value")
    in_first_split = col("file_block_start") == 0
    return (
        spark.read.text(paths)
        .select(
            line,
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start",
        )
        .filter(~is_blank(line) & (in_first_split | ends_inside_quotes(line)))
        .withColumn("position", when(in_first_split, monotonically_increasing_id()))
        .groupBy("file_path", "file_size")
        .agg(
            min_by(line, "position").alias("header"),
            # Unlike bool_or, collect_set allows hash aggregation even though the other aggregate holds a string.
            array_contains(
                collect_set(when(ends_inside_quotes(line), True)), True
            ).alias("spans_lines"),
        )
        .withColumn("header_spans_lines", ends_inside_quotes(col("header")))
    )
