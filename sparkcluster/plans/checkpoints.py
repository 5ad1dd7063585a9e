"""Saved fit state: find the last complete iteration of a run and resume it.

A run saves, after every iteration, one row per cluster with its centroid and
the iteration's cost. A run that stopped mid-write leaves an iteration with
missing clusters, and a retried write may repeat rows.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkcluster.operators.centroids import centroids_from_rows
from sparkcluster.operators.fit import PointSet
from sparkcluster.plans.export_lines import points
from sparkcluster.session import fresh_dir, path_exists
from sparkcluster.sources.lines import STAT_DIM
from sparkcluster.sources.tables import read_table

CHECKPOINT_COLUMNS = ("run_id", "iteration", "cluster_id", "centroid", "cost")

CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("cost", T.DoubleType(), False),
        T.StructField("saved_at", T.TimestampNTZType(), False),
    ]
)


def last_complete(checkpoints: DataFrame) -> DataFrame:
    """Rows of the highest complete iteration of every run.

    k is the number of distinct cluster ids of the run. An iteration is
    complete when it has all k clusters and every cluster's rows agree.
    """
    rows = checkpoints.select(*CHECKPOINT_COLUMNS).distinct()
    per_cluster = rows.groupBy("run_id", "iteration", "cluster_id").agg(F.count(F.lit(1)).alias("variants"))
    per_iter = per_cluster.groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("clusters"), F.max("variants").alias("variants")
    )
    k = rows.groupBy("run_id").agg(F.count_distinct("cluster_id").alias("k"))
    complete = per_iter.join(k, "run_id").where((F.col("clusters") == F.col("k")) & (F.col("variants") == 1))
    best = complete.groupBy("run_id").agg(F.max("iteration").alias("iteration"))
    return rows.join(best, ["run_id", "iteration"]).select(*CHECKPOINT_COLUMNS)


def last_complete_checkpoint(spark: SparkSession, base: str) -> DataFrame:
    """The last fully written iteration of every saved run."""
    return last_complete(read_table(spark, base, "fit_checkpoints", *CHECKPOINT_COLUMNS))


class CheckpointWriter:
    """Appends each new iteration's centroids and cost under one run id."""

    def __init__(self, spark: SparkSession, path: str, run_id: str) -> None:
        self.spark = spark
        self.path = path
        self.run_id = run_id

    def __call__(self, iteration: int, centroids: list[list[float]], cost: float) -> None:
        now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        rows = [(self.run_id, iteration, j, [float(x) for x in c], float(cost), now) for j, c in enumerate(centroids)]
        self.spark.createDataFrame(rows, CHECKPOINT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def resume_fit_from_checkpoint(
    spark: SparkSession, base: str, run_id: str = "2026-12-02_0300", max_iter: int = 100, store: str | None = None
) -> DataFrame:
    """Continue a stopped run from its last complete iteration and finish it.

    New iterations are saved under the same run id in the folder ``store``, and
    those that an earlier call left there count as saved. Without it each call
    saves into a folder of its own.
    """
    known = read_table(spark, base, "fit_checkpoints", *CHECKPOINT_COLUMNS)
    if store and path_exists(spark, store):
        known = known.unionByName(spark.read.schema(CHECKPOINT_SCHEMA).parquet(store).select(*CHECKPOINT_COLUMNS))
    saved = last_complete(known.where(F.col("run_id") == run_id)).collect()
    if not saved:
        raise ValueError(f"run {run_id!r} has no complete iteration")
    last = saved[0]["iteration"]
    cost = saved[0]["cost"]
    init = centroids_from_rows([(r["cluster_id"], r["centroid"]) for r in saved], STAT_DIM)
    sink = CheckpointWriter(spark, store or os.path.join(fresh_dir(spark, "resume_fit"), "fit_checkpoints"), run_id)
    pts = PointSet(points(spark, base), STAT_DIM, id_col="point_id")
    result = pts.fit(init, 10.0, max_iter, start_iteration=last, start_cost=cost, on_iteration=sink).release()
    return result.centroids_df().select(
        "cluster_id",
        "centroid",
        F.lit(result.iterations).cast("int").alias("last_iteration"),
        F.lit(result.final_cost).cast("double").alias("final_cost"),
    )
