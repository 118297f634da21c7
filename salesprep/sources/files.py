"""Utilities for small files and directory listings on any file system that Spark supports.

PySpark has no public file API, so this module uses the session's Hadoop client. It therefore has
the same file systems and credentials as Spark's own reads and writes.
"""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literally(path: str) -> str:
    """Escape glob characters so that Spark treats the path as a literal."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names matching a glob pattern, or an empty list if the folder is absent."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def find_last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last name that :func:`list_names` would list, without fetching the others."""
    statuses = _glob_status(spark, folder, pattern)
    return statuses[-1].getPath().getName() if statuses else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """List the names in a folder, or a file's own name. A missing path gives an empty list."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [status.getPath().getName() for status in statuses]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that must not exist yet."""
    (file_system, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using :func:`create_binary_file`."""
    create_binary_file(spark, path, text.encode())


def create_binary_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a file. Raise ``FileExistsError`` if it already exists."""
    file_system, target_path = _get_filesystem_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> list[JavaObject]:
    file_system, glob_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return file_system.globStatus(glob_path) or []


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
