"""Centroid sets: small, validated, numbered 0 … k−1.

A centroid set is at most k rows of d doubles, so it lives on the driver and
travels to executors as literals inside the plan. Its size is checked against
``MAX_CENTROID_VALUES`` before it is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on k * d for centroids carried as plan literals.
MAX_CENTROID_VALUES = 1_000_000

CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
    ]
)


class InvalidCentroids(ValueError):
    """A centroid set that cannot start or continue a fit."""


def check_centroids(vectors: Sequence[Sequence[float]], dim: int | None = None) -> list[list[float]]:
    """Validate a centroid list: non-empty, one dimension, finite, distinct."""
    if not vectors:
        raise InvalidCentroids("no centroids")
    vecs = [[float(x) if x is not None else math.nan for x in v] for v in vectors]
    dims = {len(v) for v in vecs}
    if len(dims) != 1:
        raise InvalidCentroids(f"centroids have different lengths {sorted(dims)}")
    d = dims.pop()
    if d == 0:
        raise InvalidCentroids("centroids are empty vectors")
    if dim is not None and d != dim:
        raise InvalidCentroids(f"centroids have {d} elements, points have {dim}")
    if len(vecs) * d > MAX_CENTROID_VALUES:
        raise InvalidCentroids(f"{len(vecs)} x {d} centroids exceed {MAX_CENTROID_VALUES} values")
    for j, v in enumerate(vecs):
        if not all(math.isfinite(x) for x in v):
            raise InvalidCentroids(f"centroid {j} holds a null, NaN or infinite value")
    if len({tuple(v) for v in vecs}) != len(vecs):
        raise InvalidCentroids("two centroids are equal")
    return vecs


def centroids_from_rows(rows: Iterable, dim: int | None = None) -> list[list[float]]:
    """Centroid list from (cluster_id, centroid) rows numbered exactly 0 … k−1."""
    pairs = [(r[0], r[1]) for r in rows]
    ids = sorted(p[0] for p in pairs)
    if ids != list(range(len(pairs))):
        raise InvalidCentroids(f"cluster ids {ids} are not 0 … k-1 each once")
    ordered = [list(v) if v is not None else [] for _, v in sorted(pairs, key=lambda p: p[0])]
    return check_centroids(ordered, dim)


def collect_centroids(df: DataFrame, dim: int | None = None, max_rows: int = 10_000) -> list[list[float]]:
    """Collect a (cluster_id, centroid) DataFrame, refusing more than ``max_rows``."""
    rows = df.select("cluster_id", "centroid").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise InvalidCentroids(f"more than {max_rows} centroids")
    return centroids_from_rows(rows, dim)


def centroids_frame(spark: SparkSession, vectors: Sequence[Sequence[float]]) -> DataFrame:
    """A k-row (cluster_id, centroid) DataFrame."""
    rows = [(j, [float(x) for x in v]) for j, v in enumerate(vectors)]
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


def seed_set(spark: SparkSession, seed_sets: DataFrame, name: str, dim: int | None = None) -> list[list[float]]:
    """The named seed set from a seed_sets table, validated."""
    rows = seed_sets.where(F.col("set_name") == name).select("cluster_id", "centroid").distinct()
    return collect_centroids(rows, dim)
