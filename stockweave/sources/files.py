"""Access small files and directories on any file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark reads the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


class Folder:
    """A local, HDFS or object-store directory; names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._at(""))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def has(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._file_system.exists(self._at(name))

    def signature(self, name: str) -> str:
        """Return a fingerprint that changes when the file or directory ``name`` is rewritten or appended to."""
        summary = self._file_system.getContentSummary(self._at(name))
        modified_at = self._file_system.getFileStatus(
            self._at(name)
        ).getModificationTime()
        return f"{self.path}/{name}: {summary.getFileCount()} files, {summary.getLength()} bytes at {modified_at}"

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file; an existing file is never overwritten."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._at(pattern)) or []

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
