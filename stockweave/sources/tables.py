"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode empties a table before writing, so a failed job leaves no readable data.
Here each write goes to its own directory and is then published by a small numbered manifest that
lists the directories making up the table::

    order_lines/
        write=5f1c.../order_date_ist=2026-04-01/part-....parquet
        _published/0000000001.json

Readers therefore never see a partial write. Files are never deleted; see
:meth:`Table.unused_folders`. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stockweave.operators.rows import union_all
from stockweave.sources.catalog import is_in_memory_catalog, replace_view
from stockweave.sources.files import NULL_PARTITION, Folder
from stockweave.sources.schemas import (
    INPUT_SCHEMAS,
    PARTITION_COLUMNS,
    TABLES_WRITTEN_WITHOUT_SHUFFLE,
)
from stockweave.sources.scratch import new_scratch_path
from stockweave.sources.task_sizes import bounded_tasks

log = logging.getLogger(__name__)

# A job's progress metadata, committed atomically with the rows it describes.
Progress = Mapping[str, str | int]

# Files that average fewer rows than this are rebalanced when their partitions are rewritten.
_MIN_ROWS_PER_FILE = 5000

# IDs and timestamps that overflow dictionary encoding are delta-encoded by Parquet v2, but plain-encoded by v1.
_FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)


class Table:
    """A versioned table. Partitions are identified by the date or integer values of its first partition column.

    Rows are shuffled by partition before writing, unless they are all new and ``grouped`` indicates
    that they are already clustered. ``on_publish`` is called with the table after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        grouped: bool = False,
        on_publish: Callable[[Table], None] = lambda table: None,
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self._grouped = grouped
        self._on_publish = on_publish
        self._seen = _Version()
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._folder.has(_version_file(1))

    def version(self) -> int:
        """Return the current version number, or 0 if the table has never been published."""
        return self._current().number

    def progress(self) -> Progress:
        """Return the progress metadata committed since the table was last replaced."""
        return self._current().progress

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``; later writes do not affect it."""
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(current.schema)
        paths = self._paths(current, partitions)
        if not paths:
            return self.spark.range(0).select(
                [lit(None).cast(c.dataType).alias(c.name) for c in schema]
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Return the partition values in ``df`` as strings, since Python dates cannot exceed the year 9999."""
        partition_col = col(self.partition_by[0])
        return {
            value
            for (value,) in df.select(partition_col)
            .distinct()
            .select(partition_col.cast("string"))
            .collect()
        }

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.prepare(df, progress)()

    def prepare(
        self, df: DataFrame, progress: Progress | None = None
    ) -> Callable[[], None]:
        """Stage ``df`` and return a callback that commits it as a full overwrite."""
        next_version = self.version() + 1
        folders = self._write(df, self._grouped)
        return lambda: self._publish(
            _Version(next_version, df.schema.jsonValue(), folders, dict(progress or {}))
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append ``df`` to the table."""
        self._change(df, progress or {}, replaced=(), grouped=self._grouped)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection | None,
        progress: Progress | None = None,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` (all if ``None``, as in :meth:`read`) with ``df``, leaving other files untouched.

        ``retained_df`` holds the existing rows to preserve in those partitions. They are already clustered,
        so they are copied without a shuffle, unless their files are small enough to need compaction.
        """
        skip_shuffle = (
            retained_df is not None
            and bool(self.partition_by)
            and self._has_large_files(partitions)
        )
        if retained_df is not None:
            df = union_all([retained_df, self._evened(df) if skip_shuffle else df])
        self._change(
            df, progress or {}, self._folder_endings(partitions), grouped=skip_shuffle
        )

    def compact(self, max_folders: int = 1) -> None:
        """Compact partitions that span more than ``max_folders`` directories into evenly sized files."""
        folders = self._current().folders
        if self.partition_by:
            folder_counts = Counter(folder.rpartition("=")[2] for folder in folders)
            if fragmented := [
                partition for partition, n in folder_counts.items() if n > max_folders
            ]:
                self.replace_partitions(self.read(fragmented), fragmented)
        elif len(folders) > max_folders:
            self.replace_partitions(self._evened(self.read()), None)

    def folders(self, partitions: Collection | None = None) -> list[str]:
        """Return the plain Parquet directories of the current version, for external tools to read."""
        return self._paths(self._current(), partitions)

    def unused_folders(self) -> list[str]:
        """Return paths orphaned by replaced or failed writes, which are safe to delete while no job is running."""
        active_folders = set(self._current().folders)
        active_write_dirs = {folder.split("/")[0] for folder in active_folders}
        orphaned = []
        for write_dir in self._folder.names("write=*"):
            orphaned += (
                sorted(set(self._folders_of(write_dir)) - active_folders)
                if write_dir in active_write_dirs
                else [write_dir]
            )
        return [f"{self.path}/{folder}" for folder in orphaned]

    def _change(
        self,
        df: DataFrame,
        progress: Progress,
        replaced: tuple[str, ...],
        grouped: bool,
    ) -> None:
        current = self._current()
        if current.number:
            _check_schema_compatibility(df, StructType.fromJson(current.schema))
        folders = [
            folder for folder in current.folders if not folder.endswith(replaced)
        ] + self._write(df, grouped)
        self._publish(
            _Version(
                current.number + 1,
                df.schema.jsonValue(),
                folders,
                {**current.progress, **progress},
            )
        )

    def _publish(self, version: _Version) -> None:
        self._folder.add_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._on_publish(self)

    def _write(self, df: DataFrame, grouped: bool) -> list[str]:
        write_dir = f"write={uuid.uuid4()}"
        if self.partition_by and not grouped:
            df = self._evened(df)
        with bounded_tasks(df.sparkSession):
            df.write.options(**_FILE_OPTIONS).partitionBy(*self.partition_by).parquet(
                f"{self.path}/{write_dir}"
            )
        return self._folders_of(write_dir)

    def _evened(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for evenly sized files, coalescing small partitions and splitting skewed ones."""
        return df.hint("rebalance", *self.partition_by)

    def _has_large_files(self, partitions: Collection | None) -> bool:
        stored_df = self.read(partitions)
        return stored_df.count() > _MIN_ROWS_PER_FILE * len(stored_df.inputFiles())

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(f"{write_dir}/{self.partition_by[0]}=*")
        ]

    def _folder_endings(self, partitions: Collection | None) -> tuple[str, ...]:
        if partitions is None:
            return ("",)
        values = (NULL_PARTITION if value is None else value for value in partitions)
        return tuple(f"/{self.partition_by[0]}={value}" for value in values)

    def _paths(self, version: _Version, partitions: Collection | None) -> list[str]:
        suffixes = self._folder_endings(partitions)
        return [
            f"{self.path}/{folder}"
            for folder in version.folders
            if folder.endswith(suffixes)
        ]

    def _current(self) -> _Version:
        """Find the latest version by exponential search from the cached one; consecutive numbering avoids a listing."""
        latest_version, step = self._seen.number, 1
        while step:
            if self._folder.has(_version_file(latest_version + step)):
                latest_version = latest_version + step
                step = 2 * step
            else:
                step //= 2
        if latest_version > self._seen.number:
            self._seen = _Version(
                **json.loads(self._folder.read_text(_version_file(latest_version)))
            )
        return self._seen


def _version_file(version: int) -> str:
    return f"_published/{version:010d}.json"


def _check_schema_compatibility(df: DataFrame, stored_schema: StructType) -> None:
    """Check that existing files stay readable: columns may be added, but cannot be dropped or change type."""
    missing_columns = sorted(
        {(column.name, column.dataType.simpleString()) for column in stored_schema}
        - set(df.dtypes)
    )
    if missing_columns:
        raise ValueError(f"the new rows lack these stored columns: {missing_columns}")


class Namespace:
    """A directory of named tables, used as the source or target of a job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @classmethod
    def create(cls, spark: SparkSession, path: str | None = None) -> Namespace:
        """Get or create the namespace at ``path``; without a path, create a new one in scratch storage."""
        namespace = cls(spark, path or new_scratch_path(spark))
        namespace._folder.create()
        return namespace

    def table(self, name: str) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""

        def refresh_views(table: Table) -> None:
            for marker_file in self._folder.names("_databases/*.name"):
                replace_view(marker_file.removesuffix(".name"), name, table)

        layout = PARTITION_COLUMNS.get(name, ()), name in TABLES_WRITTEN_WITHOUT_SHUFFLE
        return Table(self.spark, f"{self.path}/{name}", *layout, refresh_views)

    def register(self, database: str) -> None:
        """Register each table as the SQL view ``database.name``, refreshed whenever any job publishes the table."""
        if not re.fullmatch(r"\w+", database):
            raise ValueError(f"{database!r} is no valid name for a database")
        if is_in_memory_catalog(self.spark):
            log.warning(
                "the catalog is in memory, so the names in %s last only for this session",
                database,
            )
        if not self._folder.has(f"_databases/{database}.name"):
            self._folder.add_text(f"_databases/{database}.name", "")
        for name in self.published():
            replace_view(database, name, self.table(name))

    def published(self) -> list[str]:
        """Return the names of the tables published in this namespace."""
        return [name for name in self._folder.names("*") if self.table(name).exists()]

    def exported(self) -> list[str]:
        """Return the names of the input tables available as ``name.parquet`` exports."""
        exports = self._folder.names("*.parquet")
        return [name for name in INPUT_SCHEMAS if f"{name}.parquet" in exports]

    def read(self, name: str) -> DataFrame:
        """Read the published table ``name``, falling back to the export ``name.parquet``."""
        if self._is_export(name):
            return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                f"{self.path}/{name}.parquet"
            )
        return self.table(name).read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def signature(self, name: str) -> str:
        """Return a fingerprint that changes only when the table ``name`` is written to."""
        if self._is_export(name):
            return self._folder.signature(f"{name}.parquet")
        return f"{self.path}/{name}: version {self.table(name).version()}"

    def _is_export(self, name: str) -> bool:
        return name in INPUT_SCHEMAS and not self._folder.has(
            f"{name}/{_version_file(1)}"
        )
