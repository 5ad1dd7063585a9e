"""Centroids that move with each day's points instead of being fitted again.

Within a day all points go to the centroids as they stood before it. The sums of
the open day are kept apart, so a day may arrive in any number of batches; it is
closed when a later day begins. A centroid is always the mean of all points that
it received on closed days.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.operators.assign import assign_nearest_own

STATE = (
    "cluster_id int, centroid array<double>, points long, last_moved date, "
    "open_day date, open_points long, open_sum array<double>"
)


@dataclass(frozen=True)
class RunningCentroid:
    """One centroid, its weight, and what the open day has added so far."""

    centroid: tuple[float, ...]
    points: int = 0
    last_moved: datetime.date | None = None
    open_day: datetime.date | None = None
    open_points: int = 0
    open_sum: tuple[float, ...] = ()

    def closed(self) -> RunningCentroid:
        """The centroid after its open day."""
        if not self.open_points:
            return replace(self, open_day=None)
        total = self.points + self.open_points
        moved = tuple((c * self.points + s) / total for c, s in zip(self.centroid, self.open_sum, strict=True))
        return RunningCentroid(moved, total, self.open_day)

    def with_day(self, day: datetime.date, points: int, total: Sequence[float]) -> RunningCentroid:
        """The centroid with ``points`` more on its open day."""
        before = self.open_sum or (0.0,) * len(self.centroid)
        return replace(self, open_day=day, open_points=self.open_points + points, open_sum=tuple(a + b for a, b in zip(before, total, strict=True)))


Sums = dict[int, tuple[int, Sequence[float]]]
"""Number and vector sum of the points that each centroid received on a day."""


def sums_by_day(points: DataFrame, starts: dict[datetime.date, list[tuple[float, ...]]]) -> dict[datetime.date, Sums]:
    """The sums of every day in ``starts``, whose points go to the centroids given there: one job."""
    first = next(iter(starts.values()))
    k, d = len(first), len(first[0])
    rows = [(day, [list(c) for c in centres]) for day, centres in starts.items()]
    table = points.sparkSession.createDataFrame(rows, "day date, _centres array<array<double>>")
    scored = assign_nearest_own(points.join(F.broadcast(table), "day"), "_centres", k, d)
    sums = scored.groupBy("day", "cluster_id").agg(F.count("*").alias("n"), *[F.sum(F.col("features")[i]).alias(f"s{i}") for i in range(d)])
    out: dict[datetime.date, Sums] = {day: {} for day in starts}
    for r in sums.collect():
        out[r["day"]][r["cluster_id"]] = (r["n"], r[3:])
    return out


def replayed(model: list[RunningCentroid], sums: dict[datetime.date, Sums]) -> tuple[list[list[tuple[float, ...]]], list[RunningCentroid]]:
    """The centroids that each day of ``sums`` starts from, and the model after the last."""
    starts = []
    for day, own in sums.items():
        if model[0].open_day and day > model[0].open_day:
            model = [c.closed() for c in model]
        starts.append([c.centroid for c in model])
        nothing = (0, (0.0,) * len(model[0].centroid))
        model = [c.with_day(day, *own.get(j, nothing)) for j, c in enumerate(model)]
    return starts, model


def move_by_days(model: list[RunningCentroid], points: DataFrame) -> list[RunningCentroid]:
    """``model`` after the points (day, features), day by day.

    Points of a day before the open one count on the open day.

    A day needs the centroids that the day before leaves, but not a job of its
    own: all days are summed together from assumed centroids, which the sums
    then correct. Days from the first wrong assumption on are summed again. Each
    pass settles at least one day, and many once the centroids hardly move.
    """
    if model[0].open_day:
        points = points.withColumn("day", F.greatest("day", F.lit(model[0].open_day)))
    days = sorted(r["day"] for r in points.select("day").distinct().collect())
    sums: dict[datetime.date, Sums] = {day: {} for day in days}
    assumed, model_after = replayed(model, sums)
    settled = 0
    while settled < len(days):
        sums |= sums_by_day(points, dict(zip(days[settled:], assumed[settled:], strict=True)))
        found, model_after = replayed(model, sums)
        # sums may be rounded in another order when they are taken again
        wrong = (i for i in range(settled + 1, len(days)) if not np.allclose(found[i], assumed[i], rtol=1e-12, atol=0))
        settled, assumed = next(wrong, len(days)), found
    return model_after


def as_rows(spark: SparkSession, model: list[RunningCentroid]) -> DataFrame:
    """The state of ``model``, a row per centroid."""
    rows = [(j, list(c.centroid), c.points, c.last_moved, c.open_day, c.open_points, list(c.open_sum)) for j, c in enumerate(model)]
    return spark.createDataFrame(rows, STATE)


def from_rows(state: DataFrame) -> list[RunningCentroid]:
    """The model that :func:`as_rows` wrote."""
    rows = sorted(state.collect(), key=lambda r: r["cluster_id"])
    return [RunningCentroid(tuple(r["centroid"]), r["points"], r["last_moved"], r["open_day"], r["open_points"], tuple(r["open_sum"])) for r in rows]
