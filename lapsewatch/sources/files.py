"""Helpers for small metadata files on any Hadoop-compatible file system. None of them delete."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified path, including its scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Move a file or directory to `new_location`, which must not already exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    _, new_path = _get_filesystem_and_path(spark, new_location)
    fs.mkdirs(new_path.getParent())
    if fs.exists(new_path) or not fs.rename(path, new_path):
        raise OSError(f"could not rename {location} to {new_location}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children; empty if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a JSON file."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, location: str, value: Any) -> None:
    """Create a JSON file atomically, raising `FileExistsError` if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was already written by another job")
