"""Small file-system helpers over Hadoop's FileSystem API.

They work for any scheme the cluster supports (hdfs, s3a, abfs, file) by
going through the JVM, and never delete anything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Sub-folders of ``path`` whose names start with ``prefix``, sorted."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(status.getPath().toString())
    return sorted(out)


def names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders directly under ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(hpath)} if fs.exists(hpath) else set()


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The first ``attempt=`` folder under ``path`` that holds ``_SUCCESS``."""
    for attempt in list_dirs(spark, path, prefix="attempt="):
        if exists(spark, attempt + "/_SUCCESS"):
            return attempt
    return None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (fails if it already exists)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder its final name; fails if that name is taken."""
    fs, source = _fs(spark, path)
    target = _fs(spark, to)[1]
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"cannot rename {path} to {to}")


def identity(spark: SparkSession, paths: Iterable[str]) -> str:
    """A short text that changes when any file under ``paths`` does (name, size or time of change)."""
    digest = hashlib.sha256()
    for path in sorted(paths):
        fs, hpath = _fs(spark, path)
        found, names = fs.listFiles(hpath, True), []
        while found.hasNext():
            status = found.next()
            names.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        digest.update("\n".join([path, *sorted(names)]).encode())
    return digest.hexdigest()[:16]
