"""Nearest-centroid assignment.

Every operator here is a projection over the points: the centroids are plan
literals, so there is no join, no shuffle of the points and no Python. The
label is the lowest cluster id among the centres at the minimum squared
Euclidean distance, with no distance ceiling.

Distances and the arg-min over them are two stacked projections. The
optimizer keeps them apart because the label reads every distance more than
once, so each distance is computed once per point rather than once for
every comparison that uses it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcluster.functions.vectors import UNROLL_LIMIT, array_dists_sql, element_cols, nearest_sql, sq_dist_arrays, sq_dist_unrolled

# The fixed search ceiling of the original job: a point whose squared distance
# to every centroid is at least this value was labelled k + 1 there.
ORIGINAL_DISTANCE_CEILING = 1e11


def _dims(centres: Sequence[Sequence[float]]) -> int:
    return len(centres[0])


def centroid_distances(points: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """One row per point and centroid: the point's columns, cluster_id, sq_dist.

    The k distances are computed in one projection and exploded with their
    position, so the n × k result comes from a generator, not a join.
    """
    d = _dims(centres)
    dists = [sq_dist_unrolled(element_cols(features, d), c) for c in centres]
    others = [c for c in points.columns]
    return points.select(*others, F.posexplode(F.array(*dists)).alias("cluster_id", "sq_dist")).withColumn(
        "cluster_id", F.col("cluster_id").cast("int")
    )


def assign_nearest(points: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """The points with ``cluster_id`` (nearest centre) and ``sq_dist`` added.

    Above ``UNROLL_LIMIT`` terms the distances are one array built by
    higher-order functions instead of k unrolled sums.
    """
    k, d = len(centres), _dims(centres)
    keep = [f"`{c}`" for c in points.columns]
    names = [f"_d{j}" for j in range(k)]
    if k * d > UNROLL_LIMIT:
        dists = points.selectExpr(*keep, f"{array_dists_sql(features, centres)} AS _ds")
        dists = dists.selectExpr(*keep, *[f"_ds[{j}] AS {n}" for j, n in enumerate(names)])
    else:
        dists = points.select("*", *[sq_dist_unrolled(element_cols(features, d), c).alias(n) for c, n in zip(centres, names)])
    label, best = nearest_sql(names)
    return dists.selectExpr(*keep, f"{label} AS cluster_id", f"{best} AS sq_dist")


def assign_nearest_own(points: DataFrame, centres: str, k: int, d: int, features: str = "features") -> DataFrame:
    """:func:`assign_nearest` where each row brings its own k centres, as the array of arrays ``centres``.

    The centres are data, so that many sets of them share one pass and one generated plan.
    """
    keep = [f"`{c}`" for c in points.columns]
    names = [f"_d{j}" for j in range(k)]
    if k * d > UNROLL_LIMIT:
        dists = [sq_dist_arrays(F.col(features), F.col(centres)[j]) for j in range(k)]
    else:
        diffs = [[f"(`{features}`[{i}] - `{centres}`[{j}][{i}])" for i in range(d)] for j in range(k)]
        dists = [F.expr(" + ".join(f"{x} * {x}" for x in own)) for own in diffs]
    label, best = nearest_sql(names)
    return points.select("*", *[x.alias(n) for x, n in zip(dists, names)]).selectExpr(*keep, f"{label} AS cluster_id", f"{best} AS sq_dist")


def label_points(scored: DataFrame) -> DataFrame:
    """Scored points re-keyed by cluster: the distance is dropped."""
    return scored.drop("sq_dist")


def two_nearest(points: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Nearest and runner-up centre per point, with the margin between them.

    ``cluster_id`` is the lowest index at the smallest distance d1 and
    ``runner_up`` the lowest other index at the next distance d2 (d1 = d2 is
    possible). Sorting the k (distance, index) pairs orders ties by index.
    """
    d = _dims(centres)
    if len(centres) < 2:
        raise ValueError("a runner-up needs at least two centroids")
    dists = [sq_dist_unrolled(element_cols(features, d), c) for c in centres]
    pairs = F.array_sort(F.array(*[F.struct(x.alias("d"), F.lit(j).alias("j")) for j, x in enumerate(dists)]))
    first, second = pairs.getItem(0), pairs.getItem(1)
    return points.select(
        "*",
        first["j"].cast("int").alias("cluster_id"),
        second["j"].cast("int").alias("runner_up"),
        first["d"].alias("d1"),
        second["d"].alias("d2"),
    )


def flag_ambiguous(ranked: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Add ``margin = d2 − d1`` and ``ambiguous`` when margin ≤ rel_tol · max(d2, 1)."""
    margin = F.col("d2") - F.col("d1")
    return ranked.withColumn("margin", margin).withColumn(
        "ambiguous", F.col("margin") <= F.lit(rel_tol) * F.greatest(F.col("d2"), F.lit(1.0))
    )


def beyond_ceiling(
    points: DataFrame,
    centres: Sequence[Sequence[float]],
    ceiling: float = ORIGINAL_DISTANCE_CEILING,
    features: str = "features",
) -> DataFrame:
    """Points at least ``ceiling`` (squared) from every centre, with the nearest one."""
    scored = assign_nearest(points, centres, features)
    return scored.where(F.col("sq_dist") >= F.lit(float(ceiling))).select(
        "*", F.col("sq_dist").alias("min_sq_dist"), F.col("cluster_id").alias("nearest")
    )
