"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        return self._system.isFile(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._system.exists(self._root):
            return []
        statuses = self._system.listStatus(self._root)
        return sorted(statuses[i].getPath().getName() for i in range(len(statuses)))

    def data_names(self) -> list[str]:
        """List the entries that Spark reads as data, skipping names that start with a dot or an underscore."""
        return [name for name in self.names() if not name.startswith((".", "_"))]

    def partition_columns(self) -> list[str]:
        """Infer the table's partition columns from its Hive-style subdirectory names."""
        partition_dir = next(
            (
                name
                for name in self.data_names()
                if "=" in name and not self.has_file(name)
            ),
            None,
        )
        return (
            [
                partition_dir.partition("=")[0],
                *(self / partition_dir).partition_columns(),
            ]
            if partition_dir
            else []
        )

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a JSON file by writing and renaming a temp file, so readers never see a partial write."""
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._entry(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    def stamp(self, name: str) -> dict[str, int]:
        """Return a file's size and modification time as a fingerprint for change detection."""
        status = self._system.getFileStatus(self._entry(name))
        return {"length": status.getLen(), "modified": status.getModificationTime()}

    @contextmanager
    def holding(self, name: str, write_fn: Callable[[], None]) -> Iterator[None]:
        """Create the entry `name` with `write_fn`. Delete it if the block succeeds, otherwise keep it for recovery."""
        write_fn()
        yield
        self._system.delete(self._entry(name), True)

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")
