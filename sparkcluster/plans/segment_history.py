"""Segments over time, from the dated snapshots of user counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcluster.operators.assign import assign_nearest
from sparkcluster.operators.group_fits import fit_groups, score_groups, spread_groups
from sparkcluster.operators.scaling import log_vector, signed_log
from sparkcluster.plans.export_lines import seeds
from sparkcluster.plans.users import complete_counters, counter_features, published_centres
from sparkcluster.sources.lines import STAT_DIM
from sparkcluster.sources.tables import STAT_FIELDS, read_table

EPSILON = 0.0001
MAX_ITER = 100


def dated_points(stats: DataFrame) -> DataFrame:
    """(user_id, snapshot_date, features): the last load of each user's snapshots.

    A snapshot whose last load lacks a counter is left out, whatever earlier loads held.
    """
    loads = Window.partitionBy("user_id", "snapshot_date").orderBy(F.desc("loaded_at"))
    last = stats.select("user_id", "snapshot_date", *STAT_FIELDS, F.row_number().over(loads).alias("load")).where("load = 1")
    return last.where(complete_counters()).select("user_id", "snapshot_date", counter_features().alias("features"))


def all_points(spark: SparkSession, base: str) -> DataFrame:
    """The points of every snapshot date."""
    return dated_points(read_table(spark, base, "user_stats", "user_id", "snapshot_date", "loaded_at", *STAT_FIELDS))


def segment_periods(labelled: DataFrame) -> DataFrame:
    """(user_id, cluster_id, valid_from, valid_to, snapshots) from one (user_id, snapshot_date, cluster_id) a day.

    A period lasts until the user's next one begins; the last has no end. All
    steps keep a user's rows together, so they are shuffled once.
    """
    history = Window.partitionBy("user_id").orderBy("snapshot_date")
    begins = F.coalesce(F.col("cluster_id") != F.lag("cluster_id").over(history), F.lit(True))
    numbered = labelled.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(history))
    periods = numbered.groupBy("user_id", "period").agg(
        F.min("cluster_id").alias("cluster_id"), F.min("snapshot_date").alias("valid_from"), F.count("*").alias("snapshots")
    )
    until = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("period"))
    return periods.select("user_id", "cluster_id", "valid_from", until.alias("valid_to"), "snapshots")


def rebuild_segment_history(spark: SparkSession, base: str) -> DataFrame:
    """Which segment each user was in on any day, by the newest published centroids."""
    _, centres = published_centres(spark, base)
    return segment_periods(assign_nearest(all_points(spark, base), centres))


def segment_model_ageing(spark: SparkSession, base: str) -> DataFrame:
    """(fitted_on, scored_on, users, cost, fresh_cost): how well each date's segments fit later users.

    Counters are compared by their signed logarithm. ``fresh_cost`` is that of a
    fit to the later users themselves.
    """
    points = all_points(spark, base).select("snapshot_date", F.transform("features", signed_log).alias("features"))
    points = spread_groups(points, "snapshot_date", STAT_DIM)
    fits = fit_groups(points, "snapshot_date", [log_vector(s) for s in seeds(spark, base, "k3_base")], EPSILON, MAX_ITER)
    if not fits:
        raise ValueError("there are no snapshots to fit")
    pairs = [(later, date, centres) for date, centres in fits.items() for later in fits if date <= later]
    scored = score_groups(points, pairs, "snapshot_date", STAT_DIM).groupBy(F.col("fitted").alias("fitted_on"), F.col("snapshot_date").alias("scored_on"))
    costs = scored.agg(F.count("*").alias("users"), F.avg("sq_dist").alias("cost"))
    own = F.max(F.when(F.col("fitted_on") == F.col("scored_on"), F.col("cost"))).over(Window.partitionBy("scored_on"))
    return costs.withColumn("fresh_cost", own)
