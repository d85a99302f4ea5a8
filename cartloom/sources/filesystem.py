"""Path utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a directory exists and is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and not fs.listStatusIterator(hadoop_path).hasNext()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.writeUTF(text)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text_file``, or return None if it is missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readUTF()
    except Py4JJavaError:
        return None


def reserve_path(spark: SparkSession, new_path: str) -> Callable[[], object]:
    """Check that a path does not exist yet and return a cleanup callback that deletes it."""
    fs, hadoop_path = _get_fs_and_path(spark, new_path)
    if fs.exists(hadoop_path):
        raise FileExistsError(new_path)
    return lambda: fs.delete(hadoop_path, True)
