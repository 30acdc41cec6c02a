"""Small JSON documents and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_file_metadata(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of every file at or below the paths that match a glob pattern."""
    metadata = []
    for path in glob_paths(spark, pattern):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        listing = fs.listFiles(hadoop_path, True)
        while listing.hasNext():
            status = listing.next()
            metadata.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return sorted(metadata)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or []
    }


def _to_json_value(value: object) -> object:
    return value.tolist() if hasattr(value, "tolist") else str(value)


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a JSON document, serializing arrays as lists and dates as ISO strings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(
                document, indent=2, ensure_ascii=False, default=_to_json_value
            ).encode()
        )
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON document, or return None if it is missing or only partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise
    finally:
        stream.close()
