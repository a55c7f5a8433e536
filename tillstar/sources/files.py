"""Path and file utilities for any Hadoop file system configured on the cluster."""

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_committed_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory whose first write has completed.

    Other tools do not write a success marker, so a non-empty directory without one also qualifies
    unless it still contains Spark's ``_temporary`` directory.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path) or fs.exists(hadoop_path.suffix(f"/{SUCCESS_MARKER}")):
        return True
    if not fs.exists(hadoop_path) or fs.exists(hadoop_path.suffix("/_temporary")):
        return False
    return len(fs.listStatus(hadoop_path)) > 0


def has_entry_with_prefix(spark: SparkSession, directory: str, prefix: str) -> bool:
    """Return whether any entry in a directory has a name starting with ``prefix``."""
    return len(_glob_status(spark, escape_glob(f"{directory}/{prefix}") + "*")) > 0


def entries(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    statuses = _glob_status(spark, f"{escape_glob(directory)}/*")
    if len(statuses) == 0:
        return []
    # Fetch the listing as one string, "{dir/a,dir/b}", to avoid a JVM round trip per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return [
        name[:-1] for name in listing.split(f"{paths[0].getParent().toString()}/")[1:]
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path)
