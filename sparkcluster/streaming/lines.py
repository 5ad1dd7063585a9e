"""Export lines as a stream: ingest, scoring, per-day counts and moving centroids.

Export files land in a folder as Parquet files of raw lines (line_id, file_name,
line_no, value, arrived_at). Each run takes what has landed since the last one, in
the order of arrival, and stops. A batch is parsed once; its points, its rejected
lines and the names of its finished exports are committed together, so a run may
stop anywhere and be started again. An export that lands once more, under
whatever path, adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkcluster.operators.assign import assign_nearest
from sparkcluster.operators.running import RunningCentroid, as_rows, from_rows, move_by_days
from sparkcluster.sources.batches import BatchTable
from sparkcluster.sources.lines import classify_lines

LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

BATCH_BYTES = 4 << 30
"""Bytes of landed files that a batch takes; a larger file is a batch of its own."""

POINTS = "line_id long, file_name string, line_no long, features array<double>"
REJECTED = "line_id long, file_name string, line_no long, value string, reason string"
FILES = "file_name string"
LABELS = "point_id long, file_name string, arrived_at timestamp_ntz, cluster_id int, sq_dist double"
DAY_SUMS = "day date, cluster_id int, lines long, sum_sq_dist double"


def landed_lines(spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of raw lines, each with the path it landed under.

    A file is read however old its modification time is: a copy that keeps
    times may land long after it was written.
    """
    files = spark.readStream.schema(LANDED_LINE_SCHEMA).option("maxBytesPerTrigger", batch_bytes).option("maxFileAge", "36500d")
    return files.parquet(landing_dir).select("*", F.col("_metadata.file_path").alias("landed_as"))


def new_exports(lines: DataFrame, finished: DataFrame) -> DataFrame:
    """(file_name, landed_as): the exports of a batch that aren't ``finished``, by one path each."""
    return lines.groupBy("file_name").agg(F.min("landed_as").alias("landed_as")).join(finished, "file_name", "left_anti")


def take_landed(
    spark: SparkSession,
    landing_dir: str,
    table: BatchTable,
    checkpoint_dir: str,
    results: Callable[[DataFrame], dict[str, DataFrame]],
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Commit a batch to ``table`` for all that landed since the last run.

    ``results`` gets the valid lines with their ``features`` and returns the
    parts to keep beside the rejected lines and the names of the exports.
    """

    def take(batch: DataFrame, number: int) -> None:
        if number in table.committed():
            return
        # names of the files of one batch: few, as their bytes are bounded
        exports = new_exports(batch, table.read("files", FILES)).persist(StorageLevel.MEMORY_AND_DISK)
        lines = batch.join(F.broadcast(exports), ["file_name", "landed_as"]).drop("landed_as")
        judged = classify_lines(lines).where(~F.col("header")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = judged.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "value", "reason")
            valid = judged.where(F.col("reason").isNull()).drop("header", "reason", "value")
            table.commit(number, results(valid) | {"rejected": rejected, "files": exports.select("file_name")})
        finally:
            judged.unpersist()
            exports.unpersist()

    query = (
        landed_lines(spark, landing_dir, batch_bytes)
        .writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_landed_files(spark: SparkSession, landing_dir: str, table: BatchTable, checkpoint_dir: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Add the valid lines of newly landed exports to the ``points`` of ``table``."""
    take_landed(spark, landing_dir, table, checkpoint_dir, lambda valid: {"points": valid.select("line_id", "file_name", "line_no", "features")}, batch_bytes)


def score_landed_lines(
    spark: SparkSession, landing_dir: str, centres: Sequence[Sequence[float]], table: BatchTable, checkpoint_dir: str, batch_bytes: int = BATCH_BYTES
) -> None:
    """Label newly landed valid lines with their nearest centroid, and count them by day.

    The centroids are fixed for the run and travel as plan literals. The counts
    of a batch are committed with its labels; :func:`counts_by_day` adds them up.
    """

    def scored(valid: DataFrame) -> dict[str, DataFrame]:
        labels = assign_nearest(valid.withColumnRenamed("line_id", "point_id"), centres).select("point_id", "file_name", "arrived_at", "cluster_id", "sq_dist")
        sums = labels.groupBy(F.to_date("arrived_at").alias("day"), "cluster_id").agg(F.count("*").alias("lines"), F.sum("sq_dist").alias("sum_sq_dist"))
        return {"labels": labels, "day_sums": sums}

    take_landed(spark, landing_dir, table, checkpoint_dir, scored, batch_bytes)


def counts_by_day(table: BatchTable) -> DataFrame:
    """(day, cluster_id, lines, avg_sq_dist) of all labelled lines, by the day that they arrived."""
    total = table.read("day_sums", DAY_SUMS).groupBy("day", "cluster_id").agg(F.sum("lines").alias("lines"), F.sum("sum_sq_dist").alias("total"))
    return total.select("day", "cluster_id", "lines", (F.col("total") / F.col("lines")).alias("avg_sq_dist"))


def move_centroids(
    spark: SparkSession, landing_dir: str, start: Sequence[Sequence[float]], table: BatchTable, checkpoint_dir: str, batch_bytes: int = BATCH_BYTES
) -> None:
    """Move centroids with the points of each day of arrival, from ``start`` or the last saved state."""

    def moved(valid: DataFrame) -> dict[str, DataFrame]:
        saved = table.read_last("centroids")
        model = from_rows(saved) if saved is not None else [RunningCentroid(tuple(c)) for c in start]
        model = move_by_days(model, valid.select(F.to_date("arrived_at").alias("day"), "features"))
        return {"centroids": as_rows(spark, model).coalesce(1)}

    take_landed(spark, landing_dir, table, checkpoint_dir, moved, batch_bytes)


def current_centroids(table: BatchTable) -> DataFrame:
    """(cluster_id, centroid, points, last_moved) as if the last day had ended."""
    saved = table.read_last("centroids")
    if saved is None:
        raise FileNotFoundError(f"no centroids were saved in {table.root}")
    return as_rows(table.spark, [c.closed() for c in from_rows(saved)]).select("cluster_id", "centroid", "points", "last_moved")
