"""Small file-system helpers over Hadoop's FileSystem API, so any Spark-supported store works."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starloom.session import run_folder


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder in the shared work folder, deleted when the block ends."""
    path = run_folder(spark, job)
    try:
        yield path
    finally:
        fs, p = _fs_path(spark, path)
        fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, from one listing call; empty when nothing matches."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [str(st.getPath().toString()) for st in found]
