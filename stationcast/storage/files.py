"""Helpers for small files and folders on the cluster's shared storage.

All operations use the Hadoop file system that Spark is configured with.
"""

import io
import json
from typing import Any

import numpy as np
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a path to its Hadoop `FileSystem` and `Path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI without a trailing slash."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the relative paths under a folder, with children before their parents."""
    fs, hadoop_path = locate(spark, folder)
    paths = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            paths += [
                f"{name}/{subpath}" for subpath in walk(spark, f"{folder}/{name}")
            ]
        paths.append(name)
    return paths


def remove_leaf(spark: SparkSession, path: str) -> None:
    """Delete a file or empty folder created by this run, if it still exists."""
    fs, hadoop_path = locate(spark, path)
    if not (fs.isDirectory(hadoop_path) and len(fs.listStatus(hadoop_path))):
        fs.delete(hadoop_path, False)


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a file name glob to a regular expression, using the same rules as Spark's readers."""
    return spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()


def count_children(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in a folder whose names match the glob pattern."""
    fs, hadoop_path = locate(spark, folder)
    return len(
        fs.listStatus(hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))
    )


def has_file_larger_than(spark: SparkSession, path: str, size: int) -> bool:
    """Return whether any file at or under the path exceeds `size` bytes."""
    fs, hadoop_path = locate(spark, path)
    pending_paths = [hadoop_path]
    while pending_paths:
        for status in fs.listStatus(pending_paths.pop()):
            if status.isDirectory():
                pending_paths.append(status.getPath())
            elif status.getLen() > size:
                return True
    return False


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_parquet_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a Parquet file's row count and byte size, or (0, 0) if its footer is unreadable."""
    parquet, (fs, hadoop_path) = spark._jvm.org.apache.parquet.hadoop, locate(
        spark, path
    )
    try:
        input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
        reader = parquet.ParquetFileReader.open(input_file)
    except Py4JJavaError:
        # Let the scan decide whether to fail on an unreadable file or skip it.
        return 0, 0
    try:
        return reader.getRecordCount(), input_file.getLength()
    finally:
        reader.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Serialize `content` to a new JSON file."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_array(spark: SparkSession, path: str, values: np.ndarray) -> None:
    """Write an array to a new NumPy file."""
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    write_bytes(spark, path, buffer.getvalue())


def read_array(spark: SparkSession, path: str) -> np.ndarray:
    """Read an array from a NumPy file."""
    return np.load(io.BytesIO(read_bytes(spark, path)), allow_pickle=False)
