"""Checks on named seed sets before they start a fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcluster.functions.numbers import is_finite


def validate_seed_sets(seed_sets: DataFrame, dim: int = 8) -> DataFrame:
    """One row per set: k, dims, has_null, has_duplicate, ids_ok and valid.

    A set is valid when its cluster ids are exactly 0 … k−1 once each, every
    vector has ``dim`` elements, no element is null, NaN or infinite, and no
    two vectors are equal (vectors holding a null never count as equal).
    """
    rows = seed_sets.select("set_name", "cluster_id", "centroid").distinct()
    has_null = F.exists("centroid", lambda x: x.isNull())
    per_set = rows.groupBy("set_name").agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.array_sort(F.collect_set(F.size("centroid").cast("int"))).alias("dims"),
        F.max(has_null).alias("has_null"),
        F.min(F.forall("centroid", lambda x: is_finite(x))).alias("all_finite"),
        F.count_distinct("cluster_id").alias("ids"),
        F.min("cluster_id").alias("lo"),
        F.max("cluster_id").alias("hi"),
    )
    dupes = (
        rows.where(~has_null)
        .groupBy("set_name", "centroid")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("set_name")
        .agg(F.max(F.col("copies") > 1).alias("has_duplicate"))
    )
    ids_ok = (F.col("ids") == F.col("k")) & (F.col("lo") == 0) & (F.col("hi") == F.col("k") - 1)
    out = per_set.join(dupes, "set_name", "left").select(
        "set_name",
        "k",
        "dims",
        "has_null",
        F.coalesce(F.col("has_duplicate"), F.lit(False)).alias("has_duplicate"),
        ids_ok.alias("ids_ok"),
        "all_finite",
    )
    valid = (
        F.col("ids_ok")
        & (F.col("dims") == F.array(F.lit(dim)))
        & F.col("all_finite")
        & ~F.col("has_duplicate")
    )
    return out.select("set_name", "k", "dims", "has_null", "has_duplicate", "ids_ok", valid.alias("valid"))


def validate_named_seed_sets(spark, base: str, dim: int = 8) -> DataFrame:
    """Verdict on every set of the seed_sets table under ``base``."""
    from sparkcluster.sources.tables import read_table

    return validate_seed_sets(read_table(spark, base, "seed_sets", "set_name", "cluster_id", "centroid"), dim)
