"""Helpers for small control files on the cluster's configured file system.

PySpark has no public file API, so these helpers call the Hadoop FileSystem API through the session's JVM.
"""

import json
import uuid
from functools import cache
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that other applications resolve it to the same location."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the file and subfolder names in a folder. Return an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each file name in a folder to its size in bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    }


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system. An existing file is never overwritten."""
    (fs, src), (_, dst) = get_fs_and_path(spark, path), get_fs_and_path(spark, new_path)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(f"{new_path} has already been written")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read and parse a small JSON file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_head(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from the start of a file of any size."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Serialize ``content`` as JSON and write it with ``write_text_atomic``."""
    write_text_atomic(spark, path, json.dumps(content))


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, so readers never see partial content. An existing file is never overwritten."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
