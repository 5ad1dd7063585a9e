"""Session-level helpers: the shared work folder and durable materialisation.

Jobs write their run folders, stream checkpoints and lineage checkpoints under
the folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is absent (a local session, as in tests) does the library create a
private temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="sparkcluster-")
        sc.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "lineage"))
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = work_root(spark)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(os.path.join(root, "lineage"))


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job``."""
    return os.path.join(work_root(spark), "jobs", job, uuid.uuid4().hex)


def materialize(df: DataFrame, durable: bool) -> DataFrame:
    """Keep ``df`` for repeated use.

    ``durable`` writes it to the reliable checkpoint folder first, which cuts
    lineage that holds shuffles, so a lost executor costs a re-read rather
    than a recomputation of the upstream stages. Either way the rows are then
    cached in memory and on local disk.
    """
    if durable:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
