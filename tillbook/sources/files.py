"""Marker file utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import copy
import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or ()

    def subfolder(self, name: str) -> Folder:
        """Return a subdirectory, which need not exist."""
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def has(self, name: str = "") -> bool:
        """Return whether the entry exists, or the directory itself if no name is given."""
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._fs.isFile(self._child(""))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def parents(self, pattern: str) -> list[str]:
        """Return the parent directory name of each entry that matches a glob pattern."""
        return [
            entry.getPath().getParent().getName() for entry in self._matches(pattern)
        ]

    def has_data(self) -> bool:
        """Return whether the path or glob pattern has data, ignoring hidden and marker files."""
        return any(entry.isFile() for entry in self._matches("")) or self.has_match(
            "[!_.]*"
        )

    def write_marker(self, name: str, content: dict) -> None:
        """Create or overwrite a JSON marker file."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()

    def read_marker(self, name: str) -> dict | None:
        """Return a marker's content, or None if it is missing or partially written."""
        if not self.has(name):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    @contextmanager
    def new_subfolder(self, name: str) -> Iterator[str]:
        """Create a temporary subdirectory, yield its path and delete it on success.

        It is kept if the block raises, so that a later run can recover its contents.
        """
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_dir = self._child(name)
        self._fs.mkdirs(temp_dir)
        yield f"{self.path}/{name}"
        self._fs.delete(temp_dir, True)
