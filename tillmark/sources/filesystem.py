"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a folder, or 0 if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    return (
        filesystem.getContentSummary(hadoop_path).getLength()
        if filesystem.exists(hadoop_path)
        else 0
    )


def fingerprint_files(spark: SparkSession, uris: Iterable[str]) -> str:
    """Return a hash of file metadata that changes when a file is added, removed or rewritten."""
    digest = hashlib.sha256()
    for uri in sorted(uris):
        filesystem, hadoop_path = _resolve(spark, unquote(uri))
        status = filesystem.getFileStatus(hadoop_path)
        digest.update(
            f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()


def touch(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.create(hadoop_path).close()


def claim_if_new(spark: SparkSession, folder: str) -> None:
    """Mark the folder as owned by this run if it does not exist yet."""
    if not exists(spark, folder):
        _owned_folders.add(folder)


def remove_if_owned(spark: SparkSession, folder: str) -> None:
    """Delete the folder only if this run owns it."""
    if folder in _owned_folders:
        _owned_folders.remove(folder)
        filesystem, hadoop_path = _resolve(spark, folder)
        filesystem.delete(hadoop_path, True)


class TemporaryFolder:
    """A folder that is deleted on release or when the application exits.

    The folder must not already exist, so cleanup only ever deletes data written by this run.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._filesystem, self._location = _resolve(spark, self.path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def release(self) -> None:
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)
