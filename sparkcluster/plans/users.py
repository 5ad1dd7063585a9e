"""Jobs over the user tables: snapshots, activity log and the segment table.

* ``latest_user_stats``: the newest snapshot per user, corrections applied.
* ``user_activity_features``: one 8-count activity vector per user.
* ``segment_latest_user_stats``: cluster current counters and merge each
  user's segment into the segment table.
* reports on segments: migration between runs and per-segment profiles.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcluster.operators.assign import assign_nearest
from sparkcluster.operators.fit import FitResult, PointSet
from sparkcluster.plans.export_lines import seeds
from sparkcluster.session import fresh_dir
from sparkcluster.sources import sinks, versioned
from sparkcluster.sources.centroid_files import latest_published, parse_published_centroids
from sparkcluster.sources.lines import STAT_DIM, drop_header_lines
from sparkcluster.sources.tables import STAT_FIELDS, read_table

ACTION_TYPES = ("up_vote", "down_vote", "question", "answer", "comment", "edit", "accept", "badge")
"""Counted activity types, in feature order."""

USER_STATS_COLUMNS = (
    "user_id",
    "snapshot_date",
    "reputation",
    "views",
    "up_votes",
    "down_votes",
    "questions",
    "answers",
    "comments",
    "badges",
    "created_at",
    "last_access_at",
    "display_name",
    "location",
    "about_me",
    "loaded_at",
)

NEW_RUN_ID = "2027-01-01_0000"
NEW_RUN_AT = datetime.datetime(2027, 1, 1, 0, 0, 0)


def latest_snapshots(stats: DataFrame) -> DataFrame:
    """One row per user: greatest snapshot_date, then greatest loaded_at.

    ``row_number() = 1`` lets Spark keep only the top row per user within each
    partition before the shuffle, so repeated loads never all travel.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("snapshot_date").desc(), F.col("loaded_at").desc())
    return stats.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_user_stats(spark: SparkSession, base: str) -> DataFrame:
    """The current row of every user, all columns unchanged."""
    return latest_snapshots(read_table(spark, base, "user_stats", *USER_STATS_COLUMNS))


def counter_features() -> F.Column:
    """The eight counters as ``ARRAY<DOUBLE>`` in export field order."""
    return F.array(*[F.col(c).cast("double") for c in STAT_FIELDS])


def complete_counters() -> F.Column:
    """True when none of the eight counters is null."""
    ok = F.lit(True)
    for c in STAT_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return ok


def user_points(spark: SparkSession, base: str) -> DataFrame:
    """Current users with all counters present: (user_id, features)."""
    latest = latest_user_stats(spark, base)
    return latest.where(complete_counters()).select("user_id", counter_features().alias("features"))


def incomplete_users(spark: SparkSession, base: str) -> DataFrame:
    """Current users set aside because a counter is null."""
    return latest_user_stats(spark, base).where(~complete_counters())


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """One row per action_id; redelivered copies are identical rows."""
    return actions.dropDuplicates(["action_id"])


def dedupe_user_actions(spark: SparkSession, base: str) -> DataFrame:
    """The activity log with every redelivered event counted once."""
    return dedupe_actions(read_table(spark, base, "user_actions"))


def action_kind() -> F.Column:
    """The type of an event, trimmed and in lower case."""
    return F.lower(F.regexp_replace(F.col("action_type"), r"^\s+|\s+$", ""))


def count_actions(unique: DataFrame, *periods: str) -> DataFrame:
    """(user_id, features): counts of the eight action types per user, from one row per event.

    Types are trimmed and lower-cased; unknown types and rows without a user or
    type are ignored. ``periods`` names columns to count apart, such as a month.
    A partial aggregate reduces a hot account before its rows move.
    """
    counted = unique.select("user_id", *periods, action_kind().alias("kind")).where(
        F.col("user_id").isNotNull() & F.col("kind").isin(*ACTION_TYPES)
    )
    counts = [F.sum(F.when(F.col("kind") == t, 1.0).otherwise(0.0)) for t in ACTION_TYPES]
    return counted.groupBy("user_id", *periods).agg(F.array(*counts).alias("features"))


def activity_features(actions: DataFrame, *periods: str) -> DataFrame:
    """The counts of an event log in which events may be repeated."""
    return count_actions(dedupe_actions(actions.select("action_id", "user_id", "action_type", *periods)), *periods)


def user_activity_features(spark: SparkSession, base: str) -> DataFrame:
    """One activity vector per user over the whole event log."""
    return activity_features(read_table(spark, base, "user_actions", "action_id", "user_id", "action_type"))


def segment_activity_from_actions(spark: SparkSession, base: str) -> DataFrame:
    """Four activity segments of users from the act_k4 seeds."""
    pts = PointSet(user_activity_features(spark, base), len(ACTION_TYPES), id_col="user_id", durable=True)
    result = pts.fit(seeds(spark, base, "act_k4"), 10.0, 100).release()
    return result.summary_df().select("cluster_id", "size", "sse", "centroid")


def current_segments(segments: DataFrame) -> DataFrame:
    """One row per user: greatest assigned_at, then greatest run_id."""
    w = Window.partitionBy("user_id").orderBy(F.col("assigned_at").desc(), F.col("run_id").desc())
    cols = ["user_id", "segment", "run_id", "assigned_at"]
    return segments.select(*cols).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*cols)


def current_user_segments(spark: SparkSession, base: str) -> DataFrame:
    """The segment table as one current row per user."""
    return current_segments(read_table(spark, base, "user_segments"))


def merge_segments(current: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: users in ``new`` take its row, others keep their current row.

    One shuffle on user_id: both sides are unioned with a priority and the
    top row per user kept. Merging the same rows twice gives the same table.
    """
    cols = ["user_id", "segment", "run_id", "assigned_at"]
    both = current_segments(current).select(*cols, F.lit(0).alias("_p")).unionByName(
        new.select(*cols, F.lit(1).alias("_p"))
    )
    w = Window.partitionBy("user_id").orderBy(
        F.col("_p").desc(), F.col("assigned_at").desc(), F.col("run_id").desc()
    )
    return both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*cols)


def fit_user_segments(spark: SparkSession, base: str) -> tuple[PointSet, FitResult]:
    """The three-segment fit of current user counters from k3_base."""
    pts = PointSet(user_points(spark, base), STAT_DIM, id_col="user_id", durable=True)
    return pts, pts.fit(seeds(spark, base, "k3_base"), 10.0, 100)


def user_segment_rows(result: FitResult) -> DataFrame:
    """(user_id, segment, sq_dist) from the last iteration's labels."""
    return result.assignments().select("user_id", F.col("cluster_id").alias("segment"), "sq_dist")


def ensure_segment_table(spark: SparkSession, base: str, root: str) -> None:
    """Start the versioned segment table from the input table, once."""
    if versioned.current_version(spark, root) is None:
        versioned.publish(spark, root, read_table(spark, base, "user_segments"), "initial")


def merge_run(spark: SparkSession, root: str, rows: DataFrame, run_id: str, at: datetime.datetime) -> str:
    """Merge one run's (user_id, segment) rows into the segment table atomically."""
    new = rows.select(
        "user_id",
        F.col("segment").cast("int").alias("segment"),
        F.lit(run_id).alias("run_id"),
        F.lit(at).cast("timestamp_ntz").alias("assigned_at"),
    )
    merged = merge_segments(versioned.read_current(spark, root), new)
    return versioned.publish(spark, root, merged, f"run-{run_id}")


def segment_latest_user_stats(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Cluster current users, write the run, merge segments; return the labels.

    ``table`` is the folder of the versioned segment table that runs share. It
    starts as a copy of ``user_segments``; without it the run keeps its own.
    """
    pts, result = fit_user_segments(spark, base)
    run_dir = sinks.claim_run(spark, fresh_dir(spark, "segment_latest_user_stats"), NEW_RUN_ID)
    incomplete_users(spark, base).write.mode("errorifexists").parquet(os.path.join(run_dir, "quarantine"))
    sinks.write_centroids(result.centroids_df(), run_dir)
    sinks.write_cost_history(result.history_df(), run_dir)
    rows = user_segment_rows(result)
    root = table or os.path.join(run_dir, "segment_table")
    ensure_segment_table(spark, base, root)
    merge_run(spark, root, rows, NEW_RUN_ID, NEW_RUN_AT)
    return rows


def merge_user_segments(spark: SparkSession, base: str) -> DataFrame:
    """Merge the new run into a fresh copy of the segment table, twice; read it."""
    _, result = fit_user_segments(spark, base)
    root = os.path.join(fresh_dir(spark, "merge_user_segments"), "user_segments")
    ensure_segment_table(spark, base, root)
    rows = user_segment_rows(result)
    merge_run(spark, root, rows, NEW_RUN_ID, NEW_RUN_AT)
    merge_run(spark, root, rows, NEW_RUN_ID, NEW_RUN_AT)
    return versioned.read_current(spark, root)


def segment_migration(spark: SparkSession, base: str) -> DataFrame:
    """Users counted by (current segment, new segment), either side may be null."""
    _, result = fit_user_segments(spark, base)
    old = current_user_segments(spark, base).select("user_id", F.col("segment").alias("old_segment"))
    new = user_segment_rows(result).select("user_id", F.col("segment").alias("new_segment"))
    joined = old.join(new, "user_id", "full_outer")
    return joined.groupBy("old_segment", "new_segment").agg(F.count(F.lit(1)).alias("users"))


def segment_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Mean raw counters and account age of the users of each new segment."""
    _, result = fit_user_segments(spark, base)
    segs = user_segment_rows(result).select("user_id", "segment")
    latest = latest_user_stats(spark, base)
    joined = segs.join(latest, "user_id")
    age = F.datediff(F.col("snapshot_date"), F.to_date(F.col("created_at")))
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in STAT_FIELDS],
        F.avg(age.cast("double")).alias("avg_account_days"),
    )


def write_user_export(spark: SparkSession, base: str, out: str) -> None:
    """Write the counters of current users as text files with a header each."""
    users = latest_user_stats(spark, base).where(complete_counters())
    users.select(*[F.col(c).cast("long").alias(c) for c in STAT_FIELDS]).write.mode("errorifexists").option(
        "header", True
    ).csv(out)


def export_user_stats_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write current counters as headed CSV export files; read back the data lines."""
    out = os.path.join(fresh_dir(spark, "export_user_stats_csv"), "export")
    write_user_export(spark, base, out)
    return drop_header_lines(spark.read.text(out)).select("value")


def published_centres(spark: SparkSession, base: str) -> tuple[str, list[list[float]]]:
    """The name and the centroids of the newest valid published file."""
    latest = latest_published(parse_published_centroids(spark, base)).collect()
    if not latest:
        raise ValueError("no valid published centroid file")
    return latest[0]["file_name"], [list(r["centroid"]) for r in sorted(latest, key=lambda r: r["cluster_id"])]


def assign_users_to_published_segments(spark: SparkSession, base: str) -> DataFrame:
    """Score current users against the newest valid published centroid file."""
    file_name, centres = published_centres(spark, base)
    scored = assign_nearest(user_points(spark, base), centres)
    return scored.select("user_id", "cluster_id", "sq_dist", F.lit(file_name).alias("file_name"))
