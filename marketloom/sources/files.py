"""File utilities for any file system that Spark is configured to access."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join(directory: str, *names: str) -> str:
    """Append segments to a path or URL."""
    return "/".join([str(directory).rstrip("/"), *names])


def child_path(directory: str, name: str) -> str:
    """Return a named output's path. The name cannot resolve to ``directory`` itself or escape it."""
    if not re.fullmatch(r"[^\W_][\w .-]*", name):
        raise ValueError(f"Not a plain output name: {name!r}")
    return join(directory, name)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URL of a path, so that equivalent paths compare equal."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def contains_any(spark: SparkSession, directory: str, names: Iterable[str]) -> bool:
    """Return whether a directory contains any of ``names``, which must have no glob characters."""
    filesystem, pattern = resolve(spark, join(directory, "{" + ",".join(names) + "}"))
    return bool(filesystem.globStatus(pattern))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's direct children; empty if the directory does not exist."""
    filesystem, hadoop_path = resolve(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def to_literal_glob(url: str) -> str:
    """Convert a file URL listed by Spark into an escaped glob that matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return a marker file's text, or None if it is missing or was truncated by a failed write."""
    filesystem, hadoop_path = resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return text.removesuffix("\n") if text.endswith("\n") else None


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write one line of job state. The trailing newline marks the write as complete."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()
