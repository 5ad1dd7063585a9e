"""Segments of current users by scaled counters.

On raw counters the one with the widest range decides, and nearly everyone falls
into one segment. These jobs scale the counters first. Seeds are the first
distinct users in the order of their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.operators.assign import assign_nearest
from sparkcluster.operators.fit import PointSet
from sparkcluster.operators.matching import best_renumbering
from sparkcluster.operators.sampling import first_distinct_vectors
from sparkcluster.operators.scaling import fit_scaling
from sparkcluster.operators.silhouette import mean_silhouettes
from sparkcluster.plans.users import current_user_segments, user_points
from sparkcluster.session import fresh_dir, materialize
from sparkcluster.sources import sinks
from sparkcluster.sources.lines import STAT_DIM

EPSILON = 0.0001
MAX_ITER = 100
SEGMENTS = 3


def scaled_users(spark: SparkSession, base: str, k: int) -> tuple[DataFrame, list[list[float]]]:
    """(user_id, counters, features) of all current users, and k scaled seeds."""
    users = materialize(user_points(spark, base).withColumnRenamed("features", "counters"), durable=True)
    scaling = fit_scaling(users, STAT_DIM, "counters")
    seeds = first_distinct_vectors(users, k, "user_id", "counters")
    if len(seeds) < k:
        raise ValueError(f"only {len(seeds)} distinct users, fewer than k = {k}")
    return users.withColumn("features", scaling.column("counters")), [scaling.vector(s) for s in seeds]


def segment_scaled_users(spark: SparkSession, base: str) -> DataFrame:
    """Fit three segments and write the run; one row per segment with its mean raw counters."""
    users, seeds = scaled_users(spark, base, SEGMENTS)
    result = PointSet(users, STAT_DIM, id_col="user_id").fit(seeds, EPSILON, MAX_ITER).release()
    labelled = assign_nearest(users, result.previous)
    run_dir = sinks.claim_run(spark, fresh_dir(spark, "segment_scaled_users"), sinks.run_stamp())
    sinks.write_assignments(labelled.select("user_id", "cluster_id", "features"), run_dir, tiebreak=["user_id"])
    sinks.write_centroids(result.centroids_df(), run_dir)
    sinks.write_cost_history(result.history_df(), run_dir)
    means = labelled.groupBy("cluster_id").agg(F.array(*[F.avg(F.col("counters")[i]) for i in range(STAT_DIM)]).alias("avg_counters"))
    return result.summary_df().join(means, "cluster_id", "left")


def choose_k_by_silhouette(spark: SparkSession, base: str, ks: range = range(2, 9)) -> DataFrame:
    """The mean silhouette of fits with 2 to 8 segments; the best separated one is chosen."""
    users, seeds = scaled_users(spark, base, max(ks))
    points = PointSet(users, STAT_DIM, id_col="user_id")
    fits = points.fit_together({str(k): seeds[:k] for k in ks}, EPSILON, MAX_ITER)
    values = mean_silhouettes(points, list(fits.values()))
    points.close()
    best = max(zip(values, (-k for k in ks), strict=True))
    rows = [(k, value, (value, -k) == best) for k, value in zip(ks, values, strict=True)]
    return spark.createDataFrame(rows, "k INT, silhouette DOUBLE, chosen BOOLEAN")


def renumber_refitted_segments(spark: SparkSession, base: str) -> DataFrame:
    """Refitted segments under the numbers that most users already have.

    One row per user of the new run: user_id, label as fitted, segment after
    renumbering, and the segment before the run, if any.
    """
    users, seeds = scaled_users(spark, base, SEGMENTS)
    result = PointSet(users, STAT_DIM, id_col="user_id").fit(seeds, EPSILON, MAX_ITER).release()
    labels = assign_nearest(users, result.previous).select("user_id", F.col("cluster_id").alias("label"))
    old = current_user_segments(spark, base).select("user_id", F.col("segment").alias("previous_segment"))
    return renumbered(labels, old, SEGMENTS)


def renumbered(labels: DataFrame, old: DataFrame, k: int) -> DataFrame:
    """``labels`` (user_id, label) with the ``segment`` that matches ``old`` (user_id, previous_segment) best."""
    both = materialize(labels.join(old, "user_id", "left"), durable=True)
    known = both.where(F.col("previous_segment").between(0, k - 1)).groupBy("label", "previous_segment").count()
    numbers = best_renumbering({(r["label"], r["previous_segment"]): r["count"] for r in known.collect()}, k)
    return both.select("user_id", "label", F.array(*map(F.lit, numbers))[F.col("label")].alias("segment"), "previous_segment")
