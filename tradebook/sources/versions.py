"""Versioned table folders: every write goes to a new path, published last.

A table lives under ``<root>/<name>/`` as one folder per version,
``v<UTC millis>-<random>``, so a job never overwrites a path a running plan
may still read. A version counts only once its ``_SUCCESS`` marker exists,
which Spark's committer writes after all tasks have committed; readers take
the newest complete version. Old versions stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version_path(root: str) -> str:
    """A fresh, time-ordered version folder under ``root``."""
    return f"{root.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, *, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of the complete versions under ``root``, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                found.append(p.toString())
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version under ``root``, or None."""
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version under ``root`` as a DataFrame."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.format(fmt).load(path)
