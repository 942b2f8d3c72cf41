"""Hadoop file system helpers for operations that DataFrame readers and writers don't provide."""

import hashlib
import re

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts landing files of any age.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "3650000d")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that is unambiguous across machines and outside Spark."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or an empty directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return not (fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext())


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob pattern."""
    escaped_dir = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", directory)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path)]


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it is missing."""
    return sorted(path.rpartition("/")[2] for path in glob_paths(spark, directory, "*"))


def listing_digest(spark: SparkSession, directory: str) -> str:
    """Hash the paths and modification times of a directory's entries for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    entries = fs.listStatus(hadoop_path)
    listing = sorted(
        (entry.getPath().toString(), entry.getModificationTime()) for entry in entries
    )
    return hashlib.sha256(repr(listing).encode()).hexdigest()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory within one file system. The destination must not exist."""
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, destination)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {destination}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
