"""The exact silhouette of a clustering, without comparing pairs of points.

The squared distances from a point x to all n points of a cluster add up to
n·|x|² − 2·x·S + Q, where S is the cluster's vector sum and Q the sum of its
squared lengths. One pass over the points is therefore enough, whatever their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from sparkcluster.operators.fit import FitResult, PointSet


def _silhouette_sql(cols: Sequence[str], label: str, fit: FitResult) -> str:
    """The silhouette of a point of ``fit`` as SQL over its coordinates, |x|² and label."""
    sizes, to_cluster = fit.sizes, []
    for (n, sse, total), centre in zip(fit.last_stats, fit.previous, strict=True):
        squares = sse + sum(2 * c * s - n * c * c for c, s in zip(centre, total, strict=True))
        dot = " + ".join(f"{c} * {s!r}D" for c, s in zip(cols, total, strict=True))
        # rounding must not make a distance negative
        to_cluster.append(f"greatest({n} * _squares - 2 * ({dot}) + {squares!r}D, 0D)")
    cases = []
    for j, n in enumerate(sizes):
        others = [f"{to_cluster[i]} / {m}" for i, m in enumerate(sizes) if i != j and m]
        if n < 2 or not others:
            cases.append(f"WHEN {j} THEN 0D")
            continue
        near = others[0] if len(others) == 1 else f"least({', '.join(others)})"
        own = f"{to_cluster[j]} / {n - 1}"
        cases.append(f"WHEN {j} THEN coalesce(try_divide({near} - {own}, greatest({near}, {own})), 0D)")
    return f"CASE {label} {' '.join(cases)} END"


def mean_silhouettes(points: PointSet, fits: Sequence[FitResult]) -> list[float]:
    """The mean silhouette of each fit's last labels over all points, in one job.

    A point's value is (b − a) / max(a, b): a is its mean squared distance to
    the other points of its cluster, b that to the nearest other cluster. It is
    0 where either has no points, or both distances are 0.
    """
    labelled = points.label_many([f.previous for f in fits], keep=points.cols)
    squares = " + ".join(f"{c} * {c}" for c in points.cols)
    values = labelled.selectExpr("*", f"{squares} AS _squares")
    means = values.agg(*[F.avg(F.expr(_silhouette_sql(points.cols, f"label_{m}", fit))) for m, fit in enumerate(fits)])
    return [float(x) for x in means.first()]
