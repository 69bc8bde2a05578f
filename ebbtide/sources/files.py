"""File utilities for any Hadoop-compatible file system available to Spark."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path, matching Spark's file metadata."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    _, qualified_path = get_fs_and_path(
        spark, file_system.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` matching a glob, or an empty list if it is missing."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    matches = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in matches)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


@contextmanager
def working_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique temporary directory and delete it only if the block succeeds."""
    temp_dir = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    make_folder(spark, temp_dir)
    yield temp_dir
    file_system, hadoop_path = get_fs_and_path(spark, temp_dir)
    file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    file_system, source_path = get_fs_and_path(spark, path)
    _, target_path = get_fs_and_path(spark, new_path)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    file_system, hadoop_path = get_fs_and_path(spark, temp_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
