"""Helpers for small files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, target = _resolve_hadoop_path(spark, path)
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    file_system, target = _resolve_hadoop_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(f"another writer created {path} first")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, target = _resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatus(target) if file_system.exists(target) else []
    return sorted(status.getPath().getName() for status in statuses)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    file_system, target = _resolve_hadoop_path(spark, destination)
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], target
    ):
        raise OSError(f"could not move {source} to {destination}")


class ManagedFolder:
    """A new, uniquely named folder in `parent`. All deletions in the library go through this class."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._created = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._created)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)


class TemporaryFolder(ManagedFolder):
    """A `ManagedFolder` that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._file_system.deleteOnExit(self._created)
