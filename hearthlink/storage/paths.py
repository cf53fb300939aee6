"""Path and metadata utilities for any Hadoop-compatible file system. Not used for table data."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def new_part_path(path: str) -> str:
    """Return a unique partition directory path for appending rows to the table at ``path``.

    Appending in place is unsafe: it would also commit partial output left by a killed job.
    """
    return f"{path}/part={uuid.uuid4()}"


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, dest_path = _resolve(spark, destination)
    if fs.exists(dest_path) or not fs.rename(_resolve(spark, source)[1], dest_path):
        raise OSError(f"cannot rename {source} to {destination}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def write_once(
    spark: SparkSession, folder: str, write: Callable[[], None], version: str = ""
) -> None:
    """Call ``write`` to populate ``folder``, unless it has a success marker for this version."""
    marker_path = f"{folder}/_WRITTEN{version}"
    if not exists(spark, marker_path):
        write()
        write_text_atomically(spark, marker_path, "")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
