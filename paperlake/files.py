"""Helpers for small control files on any Hadoop file system: HDFS, object stores or local disk."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def total_size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, f"{directory}/*")
    return [status.getPath().getName() for status in fs.globStatus(path) or []]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so that the path resolves the same way in any session."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't already exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_file_exclusive(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Write a file atomically via a temp file and rename. Raise FileExistsError if it exists."""
    fs, temp_path = _resolve_hadoop_path(
        spark, f"{directory}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    _, target_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return
    fs.delete(temp_path, False)
    if fs.exists(target_path):
        raise FileExistsError(f"{directory}/{name}")
    raise OSError(f"could not write {directory}/{name}")


class TempFolder:
    """A temporary directory with a unique random name, so its owner can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = _resolve_hadoop_path(self._spark, self.location)
        fs.delete(path, True)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location. PySpark has no public API for these."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
