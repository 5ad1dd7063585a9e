"""Scaling of heavy-tailed counters before a fit.

Distances between raw counters are those of the counter with the widest range.
A signed logarithm tames the tails; then each counter gets mean 0 and
deviation 1 over the points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def signed_log(x: Column) -> Column:
    """sign(x) · ln(1 + |x|)."""
    return F.signum(x) * F.log1p(F.abs(x))


def log_vector(x: Sequence[float]) -> list[float]:
    """The same of each element of one vector, such as a seed."""
    return [math.copysign(math.log1p(abs(v)), v) for v in x]


@dataclass(frozen=True)
class Scaling:
    """A fitted scaling: the mean and deviation of each counter's signed logarithm."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def column(self, features: str) -> Column:
        """The scaled form of an array column. A counter that never varies becomes 0."""
        scaled = []
        for i, (mean, deviation) in enumerate(zip(self.means, self.deviations, strict=True)):
            y = signed_log(F.col(features)[i])
            scaled.append((y - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0))
        return F.array(*scaled)

    def vector(self, x: Sequence[float]) -> list[float]:
        """The scaled form of one vector."""
        return [(y - m) / d if d else 0.0 for y, m, d in zip(log_vector(x), self.means, self.deviations, strict=True)]


def fit_scaling(points: DataFrame, d: int, features: str = "features") -> Scaling:
    """Mean and population deviation of all ``d`` counters, in one pass."""
    logs = [signed_log(F.col(features)[i]) for i in range(d)]
    row = points.agg(*[F.avg(y) for y in logs], *[F.stddev_pop(y) for y in logs]).first()
    if row[0] is None:
        raise ValueError("there are no points to scale")
    return Scaling(tuple(row[:d]), tuple(row[d:]))
