"""Hadoop file system operations that Spark's readers and writers do not provide."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path that includes the file system scheme."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob `pattern`."""
    file_system, hadoop_path = _resolve_filesystem(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. The path must exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> dict[str, str | int]:
    """Return the path, size and modification time of a file or folder for change detection."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return {
        "path": qualify_path(spark, path),
        "bytes": size_in_bytes(spark, path),
        "time": modified_at,
    }


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises FileExistsError rather than overwriting `target`."""
    file_system, source_path = _resolve_filesystem(spark, source)
    _, target_path = _resolve_filesystem(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it on exit."""
    path = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered JSON files whose latest entry holds the current state.

    Each entry is written to a temporary file and then renamed, so readers never see a partial
    write. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        version = self._last_number()
        if version == 0:
            return None
        file_system, hadoop_path = _resolve_filesystem(self.spark, self._path(version))
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, entry: dict[str, Any]) -> None:
        """Commit `entry` as the next version."""
        path = self._path(self._last_number() + 1)
        file_system, temp_path = _resolve_filesystem(self.spark, f"{path}.draft")
        stream = file_system.create(temp_path)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        move(self.spark, f"{path}.draft", path)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"

    def _last_number(self) -> int:
        file_system, pattern = _resolve_filesystem(self.spark, f"{self.folder}/*.json")
        sorted_statuses = file_system.globStatus(pattern)
        if not sorted_statuses:
            return 0
        return int(sorted_statuses[-1].getPath().getName().removesuffix(".json"))


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
