"""Hadoop FileSystem helpers that work on any file system the session can read and write."""

from __future__ import annotations

import time
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether a Spark write to `directory` has committed, based on its `_SUCCESS` marker."""
    return exists(spark, f"{directory}/_SUCCESS")


def to_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a normalized, fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().replace(":///", ":/", 1)
    )


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Lazily yield the size in bytes of each file at or under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        files = fs.listFiles(hadoop_path, True)
        while files.hasNext():
            yield files.next().getLen()


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new file at `path`. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {path} to {target}")


def set_mtimes_in_name_order(spark: SparkSession, directory: str) -> None:
    """Assign increasing modification times in file name order, so a file stream reads `directory` in that order."""
    start_ms = 1000 * int(time.time())
    for i, name in enumerate(sorted(list_child_names(spark, directory))):
        fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
        fs.setTimes(hadoop_path, start_ms + 1000 * i, -1)
        if fs.getFileStatus(hadoop_path).getModificationTime() != start_ms + 1000 * i:
            raise OSError(
                f"the file system of {directory} cannot set modification times"
            )


def remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
