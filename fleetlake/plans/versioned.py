"""Versioned Parquet tables for merges without a transactional table format.

A table is a folder of versions ``v=<n>``; Spark writes ``_SUCCESS`` when a
version's write job commits, and the current version is the highest committed
one.  Version ``n`` is the state after the ``n``-th applied batch, so a
re-applied batch is recognized and skipped, and a write stopped midway (no
``_SUCCESS``) is simply written again on restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever file system it names."""
    fs, root, _ = _fs(spark, path)
    return fs.exists(root)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, root, _ = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of the table at ``path`` (ascending)."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else 0


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    v = current_version(spark, path) if version is None else version
    if v == 0:
        return None
    return spark.read.parquet(os.path.join(path, f"v={v}"))


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"v={version}"))
