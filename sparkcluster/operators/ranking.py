"""Ranks in a weighted graph: a node counts for more if nodes that count refer to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcluster.session import materialize

DAMPING = 0.85
PRECISION = 1e-9
STEPS = 8
"""Steps in one job. Each costs one shuffle; the state is written after the last."""


def rank_nodes(links: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> DataFrame:
    """(node, score) from links (source, target, weight); the scores add up to 1.

    A node passes ``damping`` of its score on to its targets by weight, a node
    without targets to all nodes alike; the rest is dealt out evenly. What all
    nodes receive alike only scales the scores. So each starts with 1, and what
    reaches it over ever longer paths is added until the last addition is at most
    ``precision`` of every score. Without links there are no rows.
    """
    passed = links.groupBy("source").agg(F.sum("weight").alias("all"))
    shares = links.join(passed, "source").select("source", "target", (F.lit(damping) * F.col("weight") / F.col("all")).alias("share"))
    nodes = links.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    # a node's link to itself, without a share, carries its score on to the next step
    kept = nodes.select(F.col("node").alias("source"), F.col("node").alias("target"), F.lit(None).cast("double").alias("share"))
    edges = materialize(shares.unionByName(kept).repartition("source"), durable=True)
    state = nodes.select("node", F.lit(1.0).alias("score"), F.lit(1.0).alias("added"))
    while True:
        for _ in range(STEPS):
            sent = state.join(edges, F.col("node") == F.col("source")).select(
                F.col("target").alias("node"),
                F.when(F.col("share").isNull(), F.col("score")).otherwise(0.0).alias("score"),
                F.coalesce(F.col("added") * F.col("share"), F.lit(0.0)).alias("added"),
            )
            state = sent.groupBy("node").agg((F.sum("score") + F.sum("added")).alias("score"), F.sum("added").alias("added"))
        state = state.checkpoint()
        end = state.agg(F.max(F.col("added") / F.col("score")).alias("last"), F.sum("score").alias("total")).first()
        if end["last"] is None or end["last"] <= precision:
            edges.unpersist()
            return state.select("node", (F.col("score") / F.lit(end["total"])).alias("score"))
