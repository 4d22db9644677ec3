"""Utilities for folders and small metadata files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output folder already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def resolve_mounts(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its physical location through any mount table, such as ``viewfs``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.resolvePath(hadoop_path).toString()


def unique_path(prefix: str) -> str:
    """Append a random UUID to the prefix. End the prefix with a slash to get a subfolder."""
    return f"{prefix}{uuid.uuid4()}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(unique_path(".draft-"))
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"another writer created {path} first")


def create_application_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the Spark application ends."""
    folder = unique_path(prefix)
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


class OwnedFolder:
    """A uniquely named folder that the current run owns and can therefore safely delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = unique_path(prefix)

    def remove(self) -> None:
        """Recursively delete the folder."""
        file_system, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    folder = OwnedFolder(spark, prefix)
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder.path)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder.path
    finally:
        folder.remove()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
