"""Per-cluster statistics over scored points.

Count, error and vector sum come out of one ``groupBy().agg()``: a partial
aggregate on every partition leaves at most k rows each, so one small
exchange carries the whole iteration however large or skewed the clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.operators.centroids import centroids_frame


def cluster_aggregates(scored: DataFrame, d: int, features: str = "features") -> DataFrame:
    """cluster_id, n, sse and vector_sum for every cluster with a point."""
    return scored.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sq_dist").alias("sse"),
        F.array(*[F.sum(F.col(features).getItem(i)) for i in range(d)]).alias("vector_sum"),
    )


def cluster_sizes(scored: DataFrame) -> DataFrame:
    """Points per cluster; an empty cluster has no row."""
    return scored.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))


def cluster_sse(scored: DataFrame) -> DataFrame:
    """Sum of squared distances per cluster."""
    return scored.groupBy("cluster_id").agg(F.sum("sq_dist").alias("sse"))


def cluster_vector_sums(scored: DataFrame, d: int, features: str = "features") -> DataFrame:
    """Element-wise sum of the vectors of each cluster."""
    return scored.groupBy("cluster_id").agg(
        F.array(*[F.sum(F.col(features).getItem(i)) for i in range(d)]).alias("vector_sum")
    )


def cluster_totals(scored: DataFrame, d: int, features: str = "features") -> DataFrame:
    """Vector sum and count per cluster, from one aggregate rather than a join."""
    return cluster_aggregates(scored, d, features).select("cluster_id", "vector_sum", "n")


def mean_cost(scored: DataFrame) -> DataFrame:
    """One row: the point count and the mean squared distance (null when empty)."""
    return scored.agg(F.count(F.lit(1)).alias("points"), F.avg("sq_dist").alias("cost"))


def update_centroids(
    spark: SparkSession,
    scored: DataFrame,
    previous: Sequence[Sequence[float]],
    features: str = "features",
) -> DataFrame:
    """Move each centroid to the mean of its points; an empty cluster stays put.

    The k previous centroids are a small literal table on the left of the
    join, so every cluster keeps a row and n is 0 when it lost its points.
    """
    d = len(previous[0])
    totals = cluster_aggregates(scored, d, features)
    prev = centroids_frame(spark, previous)
    joined = prev.join(F.broadcast(totals), "cluster_id", "left")
    mean = F.transform(F.col("vector_sum"), lambda x: x / F.col("n"))
    return joined.select(
        "cluster_id",
        F.when(F.col("n") > 0, mean).otherwise(F.col("centroid")).alias("centroid"),
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
    )
