"""Reproducible sampling and seeding.

Randomness comes from ``xxhash64`` of the seed and a stable key (the point id,
or the vector itself), never from row order or partitioning, so the same seed
returns the same rows on any layout. Seeds are the first k of the distinct
vectors, found by global minima without moving a point. An exact sample is cut by a key threshold, so
it is never merged in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)

CLASSES = 32
"""Classes of vectors in which a pass looks for seeds at once."""

_MIN_KEY = -(1 << 63)
_MAX_KEY = (1 << 63) - 1


def _vector_key(features: str, seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(features))


def uniform_key(seed: int, *cols: str | Column) -> Column:
    """A value in [0, 1) drawn from the seed and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def sample_exact(
    points: DataFrame,
    n: int,
    seed: int,
    id_col: str = "point_id",
) -> DataFrame:
    """Exactly min(n, N) distinct points, every subset of that size equally likely.

    Each point gets a pseudo-random key from (seed, id); the n smallest keys
    win, ties broken by id.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    keyed = points.withColumn("_key", F.xxhash64(F.lit(int(seed)), F.col(id_col)))
    return _smallest_keys(keyed, n, id_col).drop("_key")


def _key_at(q: float) -> int:
    """The signed 64-bit key below which a fraction q of uniform keys fall."""
    return max(_MIN_KEY, min(_MAX_KEY, _MIN_KEY + int(q * 2.0**64)))


def _smallest_keys(keyed: DataFrame, n: int, id_col: str) -> DataFrame:
    """The n rows with the smallest (_key, id), without gathering them in one task.

    The keys are uniform, so about n of the N rows have a key below the
    fraction n/N of the key range. One pass counts the rows below a low and a
    high threshold a few standard deviations either side; when the two
    counts bracket n, every row below the low one is taken by a filter and
    only the band between them (O(√n) rows) goes through an exact top-k for
    the remainder. A band that misses n is widened and counted again.
    """
    total = keyed.count()
    if n >= total:
        return keyed
    spread = 8.0 * math.sqrt(n) + 16.0
    while True:
        lo = _key_at((n - spread) / total)
        hi = _key_at((n + spread) / total) if n + spread < total else None
        below_hi = F.lit(True) if hi is None else F.col("_key") < F.lit(hi)
        counts = keyed.agg(
            F.count(F.when(F.col("_key") < F.lit(lo), 1)).alias("below"),
            F.count(F.when(below_hi, 1)).alias("upto"),
        ).first()
        if counts["below"] <= n <= counts["upto"]:
            break
        spread *= 4.0
    inner = keyed.where(F.col("_key") < F.lit(lo))
    band = keyed.where((F.col("_key") >= F.lit(lo)) & below_hi)
    return inner.unionByName(band.orderBy("_key", id_col).limit(n - counts["below"]))


def sample_fraction(points: DataFrame, fraction: float, seed: int, id_col: str = "point_id") -> DataFrame:
    """Each point kept independently with probability ``fraction`` (a filter, no shuffle)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction >= 1.0:
        return points
    return points.where(uniform_key(seed, id_col) < F.lit(float(fraction)))


def _first(points: DataFrame, key: Column, k: int, features: str) -> list[list[float]]:
    """The first k distinct vectors by ``key``, then by the vector itself.

    A pass finds the first row of each of ``CLASSES`` hash classes of vectors.
    Those are distinct, however often a vector repeats, and no point moves. A
    later pass looks only at what comes before the k-th vector found; it ends
    when nothing does.
    """
    rows = points.select(key.alias("key"), F.col(features).alias("vector"))
    own_class = F.pmod(F.xxhash64("vector"), F.lit(CLASSES))
    found: dict[tuple[float, ...], object] = {}
    while True:
        rest = rows
        if found:
            rest = rest.where(~F.col("vector").isin(*[F.array(*map(F.lit, v)) for v in found]))
        if len(found) == k:
            last, at = list(found.items())[-1]
            rest = rest.where((F.col("key") < F.lit(at)) | ((F.col("key") == F.lit(at)) & (F.col("vector") < F.array(*map(F.lit, last)))))
        firsts = rest.agg(*[F.min(F.when(own_class == i, F.struct("key", "vector"))).alias(f"c{i}") for i in range(CLASSES)]).first()
        new = [r for r in firsts if r is not None]
        if not new:
            return [list(v) for v in found]
        ordered = sorted([(at, v) for v, at in found.items()] + [(r["key"], tuple(r["vector"])) for r in new])
        # 0.0 and -0.0 are equal, but may be in two classes
        found = {}
        for at, v in ordered:
            if len(found) < k:
                found.setdefault(v, at)


def seed_vectors(points: DataFrame, k: int, seed: int, features: str = "features") -> list[list[float]]:
    """k distinct input vectors chosen at random, in draw order.

    Each vector gets a key hashed from (seed, vector) and the k smallest
    keys are drawn, so every distinct vector has the same chance. Fewer than k
    distinct vectors is an error.
    """
    found = _first(points, _vector_key(features, seed), k, features)
    if len(found) < k:
        raise ValueError(f"only {len(found)} distinct vectors, fewer than k = {k}")
    return found


def first_distinct_vectors(points: DataFrame, k: int, id_col: str, features: str = "features") -> list[list[float]]:
    """The first k distinct vectors met in ascending id order."""
    return _first(points, F.col(id_col), k, features)


def smallest_distinct_vectors(points: DataFrame, k: int, features: str = "features") -> list[list[float]]:
    """The k smallest distinct vectors, compared element by element."""
    return _first(points, F.lit(0), k, features)
