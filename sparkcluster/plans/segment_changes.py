"""How users move between segments, from run to run and from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcluster.operators.fit import PointSet
from sparkcluster.operators.scaling import log_vector, signed_log
from sparkcluster.plans.export_lines import seeds
from sparkcluster.plans.users import ACTION_TYPES, activity_features
from sparkcluster.sources.tables import read_table

EPSILON = 0.0001
MAX_ITER = 100


def segment_changes(segments: DataFrame) -> DataFrame:
    """(user_id, runs, changes) from a table of (user_id, run_id, segment, assigned_at).

    Copies of a row are neighbours in a user's history, so the order that finds
    changes also finds them: one shuffle is enough.
    """
    history = Window.partitionBy("user_id").orderBy("assigned_at", "run_id")
    rows = segments.select(
        "user_id",
        F.coalesce(F.col("run_id") != F.lag("run_id").over(history), F.lit(True)).alias("new"),
        F.coalesce(F.col("segment") != F.lag("segment").over(history), F.lit(False)).alias("changed"),
    )
    return rows.groupBy("user_id").agg(F.sum(F.col("new").cast("long")).alias("runs"), F.sum((F.col("new") & F.col("changed")).cast("long")).alias("changes"))


def segment_stability_over_runs(spark: SparkSession, base: str) -> DataFrame:
    """How many runs each user is in, and how often the segment changed between them."""
    return segment_changes(read_table(spark, base, "user_segments", "user_id", "run_id", "segment", "assigned_at"))


def transitions(panel: DataFrame) -> DataFrame:
    """(month, from_segment, to_segment, users) from one (user_id, month, segment) per active month.

    A user who is absent in one of two neighbouring months counts with null for
    it. Months before the first and after the last of the panel have no rows.
    """
    span = panel.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    order = Window.partitionBy("user_id").orderBy("month")
    rows = panel.select("month", "segment", *[f(c).over(order).alias(f"{f.__name__}_{c}") for f, c in ((F.lag, "month"), (F.lag, "segment"), (F.lead, "month"))])
    before = F.when(F.col("lag_month") == F.add_months("month", -1), F.col("lag_segment"))
    after = F.add_months("month", 1)
    arrived = F.struct(F.col("month").alias("month"), before.alias("from_segment"), F.col("segment").alias("to_segment"))
    left = F.struct(after.alias("month"), F.col("segment").alias("from_segment"), F.lit(None).cast("int").alias("to_segment"))
    # who is there next month too is counted then
    stays = F.coalesce(F.col("lead_month") == after, F.lit(False))
    moves = rows.select(F.inline(F.when(stays, F.array(arrived)).otherwise(F.array(arrived, left))))
    inside = (F.col("month") > F.lit(span["first"])) & (F.col("month") <= F.lit(span["last"]))
    return moves.where(inside).groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("users"))


def monthly_segment_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Cluster each user's activity of each month, and count moves between months."""
    actions = read_table(spark, base, "user_actions", "action_id", "user_id", "action_type", "action_at")
    months = activity_features(actions.withColumn("month", F.trunc(F.to_date("action_at"), "month")), "month")
    points = months.select(F.struct("user_id", "month").alias("point"), F.transform("features", signed_log).alias("features"))
    init = [log_vector(s) for s in seeds(spark, base, "act_k4")]
    result = PointSet(points, len(ACTION_TYPES), id_col="point", durable=True).fit(init, EPSILON, MAX_ITER)
    return transitions(result.assignments().select("point.user_id", "point.month", F.col("cluster_id").alias("segment")))
