"""Centroid files published by earlier runs.

Each line of such a file reads ``cluster_id,"[x1, x2, …]"``. A file is a
usable centroid set only as a whole: every line parses, every number is a
finite plain decimal, every vector has ``dim`` elements, repeated identical
lines count once, no cluster id has two different vectors, and the ids are
exactly 0 … k−1. Validation is three small aggregates keyed by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.functions.numbers import PLAIN_DECIMAL, is_finite
from sparkcluster.sources.tables import read_table

CENTROID_LINE = r'^(-?[0-9]+),"\[(.*)\]"\z'


def parse_centroid_lines(lines: DataFrame, dim: int = 8) -> DataFrame:
    """(file_name, cluster_id, centroid, line_ok) for every line of every file."""
    value = F.col("value")
    shaped = F.coalesce(value.rlike(CENTROID_LINE), F.lit(False))
    cluster_id = F.regexp_extract(value, CENTROID_LINE, 1).try_cast("int")
    texts = F.transform(F.split(F.regexp_extract(value, CENTROID_LINE, 2), ",", -1), lambda x: F.trim(x))
    numbers = F.transform(texts, lambda x: x.try_cast("double"))
    ok = (
        shaped
        & cluster_id.isNotNull()
        & (F.size(texts) == dim)
        & F.forall(texts, lambda x: x.rlike(PLAIN_DECIMAL))
        & F.forall(numbers, lambda x: is_finite(x))
    )
    return lines.select(
        "file_name",
        cluster_id.alias("cluster_id"),
        F.when(ok, numbers).alias("centroid"),
        F.coalesce(ok, F.lit(False)).alias("line_ok"),
    )


def valid_centroid_files(lines: DataFrame, dim: int = 8) -> DataFrame:
    """One row per valid file and cluster: file_name, cluster_id, centroid, k."""
    parsed = parse_centroid_lines(lines, dim)
    bad = parsed.groupBy("file_name").agg(F.sum((~F.col("line_ok")).cast("long")).alias("bad_lines"))
    pairs = parsed.where("line_ok").select("file_name", "cluster_id", "centroid").distinct()
    shape = pairs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("cluster_id").alias("ids"),
        F.min("cluster_id").alias("lo"),
        F.max("cluster_id").alias("hi"),
    )
    good = (
        bad.join(shape, "file_name")
        .where(
            (F.col("bad_lines") == 0)
            & (F.col("pairs") == F.col("ids"))
            & (F.col("lo") == 0)
            & (F.col("hi") == F.col("ids") - 1)
        )
        .select("file_name", F.col("ids").cast("int").alias("k"))
    )
    return pairs.join(good, "file_name").select("file_name", "cluster_id", "centroid", "k")


def parse_published_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Valid published centroid files, one row per file and cluster."""
    return valid_centroid_files(read_table(spark, base, "published_centroids", "file_name", "value"))


def latest_published(valid: DataFrame) -> DataFrame:
    """The rows of the valid file with the greatest name (stamps sort as time)."""
    latest = valid.agg(F.max("file_name").alias("file_name"))
    return valid.join(latest, "file_name")
