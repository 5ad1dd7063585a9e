"""k-means fits of many groups of points side by side, such as one fit a month.

Every iteration is one job for all groups that still move, however many there
are. A point meets the centroids of its group by a join, as plain columns, so the
distances stay ordinary arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcluster.functions.vectors import dim_cols, nearest_sql, spread
from sparkcluster.operators.centroids import check_centroids
from sparkcluster.session import materialize

MOST_BROADCAST = 10_000
"""Centroid sets that are sent to every task; more of them are shuffled to their points."""

Centres = Sequence[Sequence[float]]


def score_groups(points: DataFrame, sets: Iterable[tuple[object, object, Centres]], group: str, d: int) -> DataFrame:
    """Label the points of each group by every centroid set meant for it.

    ``points`` has the column ``group`` and the vector in plain columns; ``sets``
    lists (group, name of the set, centroids), all with as many centroids. A
    point gets a row for each set, with its name as ``fitted``.
    """
    sets = list(sets)
    k = len(sets[0][2])
    columns = [dim_cols(d, f"_c{j}_") for j in range(k)]
    kind = points.schema[group].dataType.simpleString()
    schema = f"`{group}` {kind}, fitted {kind}, " + ", ".join(f"{c} double" for own in columns for c in own)
    rows = [(to, name, *[float(x) for centre in centres for x in centre]) for to, name, centres in sets]
    table = points.sparkSession.createDataFrame(rows, schema)
    both = points.join(F.broadcast(table) if len(rows) <= MOST_BROADCAST else table, group)
    vector = dim_cols(d)
    distances = [" + ".join(f"({f} - {c}) * ({f} - {c})" for f, c in zip(vector, own, strict=True)) for own in columns]
    names = [f"_d{j}" for j in range(k)]
    label, best = nearest_sql(names)
    scored = both.selectExpr(f"`{group}`", "fitted", *vector, *[f"{s} AS {n}" for s, n in zip(distances, names, strict=True)])
    return scored.selectExpr(f"`{group}`", "fitted", *vector, f"{label} AS cluster_id", f"{best} AS sq_dist")


def spread_groups(points: DataFrame, group: str, d: int) -> DataFrame:
    """``points`` (``group``, features) with the vector in plain columns, kept for repeated use."""
    return materialize(points.select(group, *spread("features", d)), durable=True)


def fit_groups(points: DataFrame, group: str, init: Centres, epsilon: float, max_iter: int) -> dict[object, list[list[float]]]:
    """The centroids of each group after the last update of its own fit.

    ``points`` comes from :func:`spread_groups`. All groups start from ``init``;
    each stops by itself, after the first iteration whose cost changed by at most
    ``epsilon``. No points give no groups.
    """
    d = len(init[0])
    start = check_centroids(init, d)
    moving = {row[0]: (start, None) for row in points.select(group).distinct().collect()}
    done = {}
    for t in range(1, max_iter + 1):
        if not moving:
            break
        scored = score_groups(points, [(g, g, centres) for g, (centres, _) in moving.items()], group, d)
        sums = [F.avg(c).alias(c) for c in dim_cols(d)]
        found = {g: {} for g in moving}
        for row in scored.groupBy(group, "cluster_id").agg(F.count("*").alias("n"), F.sum("sq_dist").alias("sse"), *sums).collect():
            found[row[0]][row["cluster_id"]] = row
        for g, own in found.items():
            centres, before = moving.pop(g)
            cost = sum(r["sse"] for r in own.values()) / sum(r["n"] for r in own.values())
            updated = [[own[j][c] for c in dim_cols(d)] if j in own else old for j, old in enumerate(centres)]
            if t == max_iter or (before is not None and abs(cost - before) <= epsilon):
                done[g] = updated
            else:
                moving[g] = updated, cost
    return done
