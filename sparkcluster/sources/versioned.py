"""A table replaced atomically by writing whole new versions.

Plain Parquet folders cannot be overwritten atomically: a reader may see a
half-deleted or half-written folder. Here each replacement is written to a new
``v=<number>_<tag>`` sub-folder, and a version counts only once Spark's
committer has written its ``_SUCCESS`` marker. Readers take the highest
committed version, so they see either the old table or the new one. A version
tagged with the same tag as the current one is not written again, which makes
re-running a merge a no-op.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)_([^+]*)(?:\+.*)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """(number, tag, path) of every committed version, oldest first."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if not m or not status.isDirectory():
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(m.group(1)), m.group(2), os.path.join(root, name)))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> tuple[int, str, str] | None:
    """The newest committed version, or None for an empty table."""
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest committed version."""
    cur = current_version(spark, root)
    if cur is None:
        raise FileNotFoundError(f"table {root} has no committed version")
    return spark.read.parquet(cur[2])


def publish(spark: SparkSession, root: str, df: DataFrame, tag: str) -> str:
    """Write ``df`` as the next version, unless the current one has this tag.

    Each attempt writes a folder of its own, so what a failed one left behind
    doesn't stand in the way of the next.
    """
    if not re.fullmatch(r"[A-Za-z0-9._-]+", tag):
        raise ValueError(f"bad version tag {tag!r}")
    cur = current_version(spark, root)
    if cur is not None and cur[1] == tag:
        return cur[2]
    number = 0 if cur is None else cur[0] + 1
    path = os.path.join(root, f"v={number:06d}_{tag}+{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return path
