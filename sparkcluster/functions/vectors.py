"""Column expressions for dense vectors.

Points are carried in two shapes. The public shape is one ``features``
column of ``ARRAY<DOUBLE>``. Inside the clustering loop the vector is spread
over plain ``DOUBLE`` columns (``_f0`` … ``_f{d-1}``) so that distances are
ordinary arithmetic that whole-stage code generation compiles into one loop,
with no higher-order function or Python in the hot path.

For very wide problems the unrolled expression would outgrow a generated
method, so above ``UNROLL_LIMIT`` terms the distances fall back to
``zip_with``/``aggregate`` over the array column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest k * d for which distances are written out term by term.
UNROLL_LIMIT = 512


def dim_cols(d: int, prefix: str = "_f") -> list[str]:
    """Names of the spread-out feature columns."""
    return [f"{prefix}{i}" for i in range(d)]


def spread(features: Column | str, d: int, prefix: str = "_f") -> list[Column]:
    """Element columns ``features[0]`` … ``features[d-1]`` named by ``dim_cols``."""
    arr = F.col(features) if isinstance(features, str) else features
    return [arr.getItem(i).alias(name) for i, name in enumerate(dim_cols(d, prefix))]


def gather(cols: Sequence[str]) -> Column:
    """The spread columns packed back into one ``ARRAY<DOUBLE>``."""
    return F.array(*[F.col(c) for c in cols])


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sq_dist_unrolled(cols: Sequence[str | Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance to a literal centre, summed in dimension order."""
    terms = []
    for c, x in zip(_as_cols(cols), centre):
        diff = c - F.lit(float(x))
        terms.append(diff * diff)
    return reduce(add, terms)


def sq_dist_arrays(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two array columns of equal length."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def centre_literal(centres: Sequence[Sequence[float]]) -> Column:
    """Centroids as one literal ``ARRAY<ARRAY<DOUBLE>>`` in cluster order."""
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])


def element_cols(features: str, d: int) -> list[Column]:
    """``features[0]`` … ``features[d-1]`` as columns."""
    return [F.col(features).getItem(i) for i in range(d)]


def all_finite(arr: Column) -> Column:
    """True when no element is null, NaN or infinite."""
    return F.forall(
        arr,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    )


def double_sql(x: float) -> str:
    """A SQL double literal that parses back to exactly ``x``."""
    text = repr(float(x))
    return f"({text}D)" if text.startswith("-") else f"{text}D"


def sq_dist_sql(cols: Sequence[str], centre: Sequence[float]) -> str:
    """SQL text of the squared distance from spread columns to a literal centre."""
    terms = []
    for c, x in zip(cols, centre):
        lit = double_sql(x)
        terms.append(f"(`{c}` - {lit}) * (`{c}` - {lit})")
    return " + ".join(terms)


def nearest_sql(dist_cols: Sequence[str]) -> tuple[str, str]:
    """SQL text of (label, best) over already computed distance columns.

    The label is the lowest index among the columns at the minimum distance,
    so a tie goes to the lower cluster id, never to the nearer coordinates;
    there is no distance ceiling. The last index is the ``ELSE`` branch, which
    keeps the label non-nullable: the optimizer then has no ``IS NOT NULL``
    filter to infer and push below the projection that computes it.
    """
    k = len(dist_cols)
    if k == 1:
        return "0", f"`{dist_cols[0]}`"
    best = "least(" + ", ".join(f"`{d}`" for d in dist_cols) + ")"
    whens = " ".join(f"WHEN `{d}` = {best} THEN {j}" for j, d in enumerate(dist_cols[:-1]))
    return f"CAST(CASE {whens} ELSE {k - 1} END AS INT)", best


def array_dists_sql(features: str, centres: Sequence[Sequence[float]]) -> str:
    """SQL text of the array of distances from an array column to every centre."""
    lits = ", ".join("array(" + ", ".join(double_sql(x) for x in c) + ")" for c in centres)
    return (
        f"transform(array({lits}), c -> aggregate(zip_with(`{features}`, c, (a, b) -> (a - b) * (a - b)), "
        "0D, (s, v) -> s + v))"
    )
