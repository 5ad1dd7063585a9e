"""Writers for the outputs of a clustering run.

A run writes three tables under ``<dir>/<run_id>/``: the labelled points, the
centroids and the cost history. A run folder is never overwritten: writing to
an existing run id fails before anything is written.

* Assignments are range-partitioned on (cluster_id, tiebreak) and sorted, so
  the part files taken in name order hold ascending cluster ids, and a hot
  cluster is split over many files instead of landing in one task.
* Centroids and cost history are k and T rows: one sorted file each.
* Text forms render vectors as ``[x1, x2, …]``; they parse back to the same
  doubles.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkcluster.session import path_exists


class RunExists(FileExistsError):
    """The run folder is already there; nothing was written."""


def run_stamp(now: datetime.datetime | None = None) -> str:
    """A run id from the clock, to the minute: ``YYYY-MM-DD_HHMM``."""
    return (now or datetime.datetime.now()).strftime("%Y-%m-%d_%H%M")


def claim_run(spark: SparkSession, root: str, run_id: str) -> str:
    """Take the run folder ``<root>/<run_id>``, refusing one that exists.

    A marker file that only one run can create decides between two runs that
    start together.
    """
    run_dir = refuse_existing(spark, root, run_id)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(run_dir, "_claimed")
    try:
        marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            raise RunExists(f"run folder {run_dir} already exists") from error
        raise
    return run_dir


def refuse_existing(spark: SparkSession, root: str, run_id: str) -> str:
    """The path of a run folder that doesn't exist yet."""
    run_dir = os.path.join(root, run_id)
    if path_exists(spark, run_dir):
        raise RunExists(f"run folder {run_dir} already exists")
    return run_dir


def vector_text(arr: Column) -> Column:
    """``[x1, x2, …]`` with each double in Spark's shortest round-trip form."""
    return F.concat(F.lit("["), F.array_join(F.transform(arr, lambda x: x.cast("string")), ", "), F.lit("]"))


def sorted_assignments(labelled: DataFrame, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Labels ordered by cluster_id, then a tiebreak (the id, or the vector)."""
    if tiebreak is None:
        tiebreak = ["point_id"] if "point_id" in labelled.columns else []
    keys = [F.col("cluster_id")] + [F.col(c) for c in tiebreak]
    if not tiebreak and "features" in labelled.columns:
        keys.append(F.col("features"))
    return labelled.orderBy(*keys)


def write_assignments(
    labelled: DataFrame,
    run_dir: str,
    fmt: str = "parquet",
    tiebreak: Sequence[str] | None = None,
) -> str:
    """Write (point_id, cluster_id, features) sorted by cluster under ``run_dir``."""
    path = os.path.join(run_dir, "assignments")
    sorted_assignments(labelled, tiebreak).write.mode("errorifexists").format(fmt).save(path)
    return path


def assignment_line(cluster_id: Column, features: Column) -> Column:
    """The original tuple text form: ``(cluster_id, [x1, x2, …])``."""
    return F.concat(F.lit("("), cluster_id.cast("string"), F.lit(", "), vector_text(features), F.lit(")"))


def write_assignments_text(labelled: DataFrame, run_dir: str, tiebreak: Sequence[str] | None = None) -> str:
    """Write labels as text lines in cluster order, without header or id.

    The projection to text runs after the range-partitioned sort, so the
    order of the sorted partitions carries over to the files.
    """
    path = os.path.join(run_dir, "assignments_text")
    ordered = sorted_assignments(labelled, tiebreak)
    ordered.select(assignment_line(F.col("cluster_id"), F.col("features")).alias("value")).write.mode(
        "errorifexists"
    ).text(path)
    return path


def read_assignment_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``(cluster_id, [x1, …])`` lines back into cluster_id and features."""
    text = spark.read.text(path)
    m = F.regexp_extract
    pattern = r"^\((-?[0-9]+), \[(.*)\]\)$"
    return text.select(
        m("value", pattern, 1).try_cast("int").alias("cluster_id"),
        F.transform(F.split(m("value", pattern, 2), r",\s*"), lambda x: x.try_cast("double")).alias("features"),
    )


def write_centroids(centroids: DataFrame, run_dir: str, fmt: str = "parquet") -> str:
    """Write k centroid rows as one file sorted by cluster_id."""
    path = os.path.join(run_dir, "centroids")
    centroids.coalesce(1).sortWithinPartitions("cluster_id").write.mode("errorifexists").format(fmt).save(path)
    return path


def centroid_lines(centroids: DataFrame) -> DataFrame:
    """Headerless CSV lines: ``cluster_id,"[x1, x2, …]"``."""
    return centroids.select(
        "cluster_id",
        F.concat(F.col("cluster_id").cast("string"), F.lit(',"'), vector_text(F.col("centroid")), F.lit('"')).alias(
            "value"
        ),
    )


def write_centroids_csv(centroids: DataFrame, run_dir: str) -> str:
    """Write centroids as one headerless CSV file, one line per cluster."""
    path = os.path.join(run_dir, "centroids_csv")
    centroid_lines(centroids).coalesce(1).sortWithinPartitions("cluster_id").select("value").write.mode(
        "errorifexists"
    ).text(path)
    return path


def write_cost_history(history: DataFrame, run_dir: str, fmt: str = "parquet") -> str:
    """Write (iteration, cost, delta) as one file in iteration order."""
    path = os.path.join(run_dir, "cost_history")
    history.coalesce(1).sortWithinPartitions("iteration").write.mode("errorifexists").format(fmt).save(path)
    return path


HISTORY_READ_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
    ]
)
