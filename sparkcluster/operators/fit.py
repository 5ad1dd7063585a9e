"""Lloyd's k-means as a short driver loop over one cached point set.

Each iteration is one Spark job: a projection labels every point with its
nearest centroid (the centroids are plan literals), a partial and a final
aggregate produce count, error and vector sum per cluster, and at most k rows
come back to the driver. The plan of every iteration is built afresh from the
cached points, so lineage never grows with the iteration count.

Rules:

* iteration t labels each point with the lowest cluster id among its nearest
  centroids of iteration t−1 (squared Euclidean distance, no ceiling);
* the cost J_t is the mean of those squared distances, taken before the update;
* each centroid then moves to the mean of its points; a cluster with no
  points keeps its centroid, so there are always k;
* the fit stops after the first t with |J_t − J_t−1| ≤ ε (the first iteration
  has no previous cost unless one is given), or at t = max_iter.

The labels of the last iteration belong to the centroids before the last
update; ``FitResult.assignments`` returns exactly those.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkcluster.functions.vectors import (
    UNROLL_LIMIT,
    array_dists_sql,
    dim_cols,
    gather,
    nearest_sql,
    spread,
    sq_dist_sql,
)
from sparkcluster.operators.centroids import CENTROID_SCHEMA, check_centroids
from sparkcluster.session import ensure_checkpoint_dir, materialize

IterationHook = Callable[[int, list[list[float]], float], None]

BLOCK = 4096
"""Most points that are labelled at once when several models are fitted together."""

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("cost", T.DoubleType(), False),
        T.StructField("delta", T.DoubleType(), True),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("sse", T.DoubleType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
    ]
)


class PointSet:
    """Points prepared once for many assignments and fits.

    ``points`` needs a ``features`` column of d numbers and, optionally, an
    id column. Rows are checked once: a vector of another length or holding a
    null, NaN or infinite value fails the job (``on_invalid="fail"``) or is
    dropped (``"drop"``). The kept rows are spread into plain double columns
    and cached; ``durable=True`` also writes them to the reliable checkpoint
    folder, for inputs whose lineage holds shuffles.
    """

    def __init__(
        self,
        points: DataFrame,
        d: int,
        id_col: str | None = None,
        features: str = "features",
        durable: bool = False,
        on_invalid: str = "fail",
    ) -> None:
        self.spark = points.sparkSession
        self.d = d
        self.id_col = id_col
        self.cols = dim_cols(d)
        arr = F.col(features).cast(T.ArrayType(T.DoubleType()))
        ok = (F.size(arr) == d) & F.forall(
            arr, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
        )
        ok = F.coalesce(ok, F.lit(False))
        if on_invalid == "fail":
            guard = F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.lit(f"a point is not {d} finite numbers")).cast("boolean")
            )
        elif on_invalid == "drop":
            guard = ok
        else:
            raise ValueError("on_invalid must be 'fail' or 'drop'")
        keep = [F.col(id_col)] if id_col else []
        prepared = points.select(*keep, arr.alias("_features")).where(guard)
        prepared = prepared.select(*keep, *spread("_features", d))
        if durable:
            # counting the partitions of an adaptive plan runs its shuffles: write the rows first
            ensure_checkpoint_dir(self.spark)
            prepared = prepared.checkpoint(eager=True)
        parallelism = self.spark.sparkContext.defaultParallelism
        if prepared.rdd.getNumPartitions() < parallelism:
            prepared = prepared.repartition(parallelism)
        self.df = materialize(prepared, durable=False)
        self.n = self.df.count()
        self._blocks: DataFrame | None = None

    def features(self) -> Column:
        """The vector packed back into ``ARRAY<DOUBLE>``."""
        return gather(self.cols).alias("features")

    def with_features(self) -> DataFrame:
        """The points as (id, features) again."""
        keep = [self.id_col] if self.id_col else []
        return self.df.select(*keep, self.features())

    def scored(
        self,
        centres: Sequence[Sequence[float]],
        keep: Sequence[str] = (),
        source: DataFrame | None = None,
    ) -> DataFrame:
        """``keep`` columns plus cluster_id and sq_dist against ``centres``.

        ``source`` defaults to the cached points; it may be any frame derived
        from them that still has the spread feature columns.

        The distances are one projection and the arg-min the next; both are
        written as SQL text, so building an iteration's plan costs a handful
        of calls into the JVM whatever k and d are.
        """
        src = self.df if source is None else source
        k = len(centres)
        dist_cols = [f"_d{j}" for j in range(k)]
        if k * self.d > UNROLL_LIMIT:
            arr = gather(self.cols).alias("_features")
            dists = src.select(*keep, *self.cols, arr).selectExpr(
                *keep, *self.cols, f"{array_dists_sql('_features', centres)} AS _ds"
            )
            dists = dists.selectExpr(*keep, *self.cols, *[f"_ds[{j}] AS {c}" for j, c in enumerate(dist_cols)])
        else:
            dists = src.selectExpr(
                *keep, *self.cols, *[f"{sq_dist_sql(self.cols, c)} AS {n}" for c, n in zip(centres, dist_cols)]
            )
        label, best = nearest_sql(dist_cols)
        return dists.selectExpr(*keep, *self.cols, f"{label} AS cluster_id", f"{best} AS sq_dist")

    def assign(self, centres: Sequence[Sequence[float]]) -> DataFrame:
        """(id, cluster_id, sq_dist, features) for every point."""
        keep = [self.id_col] if self.id_col else []
        return self.scored(centres, keep).select(*keep, "cluster_id", "sq_dist", self.features())

    def cluster_stats(self, centres: Sequence[Sequence[float]]) -> list[tuple[int, float, list[float]]]:
        """(n, sse, vector_sum) per cluster id 0 … k−1 for one labelling: one job."""
        rows = (
            self.scored(centres)
            .groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("sse"), *[F.sum(c).alias(c) for c in self.cols])
            .collect()
        )
        out: list[tuple[int, float, list[float]]] = [(0, 0.0, [0.0] * self.d) for _ in centres]
        for r in rows:
            out[r["cluster_id"]] = (int(r["n"]), float(r["sse"]), [float(r[c]) for c in self.cols])
        return out

    def label_many(self, models: Sequence[Sequence[Sequence[float]]], keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns plus ``label_<m>`` and ``dist_<m>`` for every centroid set m.

        All distances are one projection and all labels the next, so any
        number of labellings costs one pass over the cached points.
        """
        dist_exprs = []
        outs = []
        for m, centres in enumerate(models):
            names = [f"_m{m}_d{j}" for j in range(len(centres))]
            dist_exprs += [f"{sq_dist_sql(self.cols, c)} AS {n}" for c, n in zip(centres, names)]
            label, best = nearest_sql(names)
            outs += [f"{label} AS label_{m}", f"{best} AS dist_{m}"]
        return self.df.selectExpr(*keep, *dist_exprs).selectExpr(*keep, *outs)

    def blocks(self) -> DataFrame:
        """The points as matrices of up to ``BLOCK`` columns, a row for each dimension, kept for many passes."""
        if self._blocks is None:

            def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for whole in batches:
                    for at in range(0, whole.num_rows, BLOCK):
                        part = whole.slice(at, BLOCK)
                        matrix = np.stack([c.to_numpy(zero_copy_only=False) for c in part.columns])
                        yield pa.RecordBatch.from_arrays([pa.array([matrix.tobytes()], pa.binary())], ["points"])

            self._blocks = materialize(self.df.select(*self.cols).mapInArrow(packed, "points binary"), durable=False)
        return self._blocks

    def multi_cluster_stats(
        self, models: Sequence[Sequence[Sequence[float]]]
    ) -> list[list[tuple[int, float, list[float]]]]:
        """``cluster_stats`` for several centroid sets in one job.

        Each task labels its blocks for every model and adds them up, so only
        a row per model and cluster leaves it. The work is matrix arithmetic,
        not expressions: those of many models make one method too long for the
        JVM to compile, and it would interpret them for every point.
        """
        sizes, d = [len(centres) for centres in models], self.d
        # a centre that is not a number is nearest to no point
        every = np.nan_to_num(np.array([c for centres in models for c in centres], float), nan=np.inf, posinf=np.inf, neginf=-np.inf)
        firsts = np.cumsum([0, *sizes])

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # n, sse and vector sum of each cluster
            totals = np.zeros((len(every), 2 + d))
            for block in (b for batch in batches for b in batch.column(0)):
                points = np.frombuffer(block.as_buffer(), float).reshape(d, -1)
                dists = np.zeros((len(every), points.shape[1]))
                for x, c in zip(points, every.T, strict=True):
                    diff = x - c[:, None]
                    dists += diff * diff
                for first, k in zip(firsts, sizes):
                    own = dists[first : first + k]
                    label = own.argmin(axis=0)
                    weights = [None, np.take_along_axis(own, label[None], axis=0)[0], *points]
                    totals[first : first + k] += np.stack([np.bincount(label, w, k) for w in weights], axis=1)
            clusters = [(m, j) for m, k in enumerate(sizes) for j in range(k)]
            columns = [*(pa.array(c, pa.int32()) for c in zip(*clusters)), *map(pa.array, totals.T)]
            yield pa.RecordBatch.from_arrays(columns, ["model", "cluster_id", "n", "sse", *cols])

        cols = self.cols
        schema = ", ".join(["model int", "cluster_id int", *(f"`{c}` double" for c in ("n", "sse", *cols))])
        agg = self.blocks().mapInArrow(added, schema).groupBy("model", "cluster_id").agg(*[F.sum(c).alias(c) for c in ("n", "sse", *cols)])
        out = [[(0, 0.0, [0.0] * d) for _ in centres] for centres in models]
        for r in agg.collect():
            out[r["model"]][r["cluster_id"]] = (int(r["n"]), float(r["sse"]), [float(r[c]) for c in cols])
        return out

    def fit(
        self,
        init: Sequence[Sequence[float]],
        epsilon: float = 10.0,
        max_iter: int = 100,
        start_iteration: int = 0,
        start_cost: float | None = None,
        on_iteration: IterationHook | None = None,
    ) -> FitResult:
        """Run Lloyd iterations from ``init``; see the module notes for the rules."""
        state = _FitState(self, init, epsilon, max_iter, start_iteration, start_cost, on_iteration)
        while True:
            result = state.advance(self.cluster_stats(state.centres))
            if result is not None:
                return result

    def fit_together(
        self,
        inits: dict[str, Sequence[Sequence[float]]],
        epsilon: float = 10.0,
        max_iter: int = 100,
    ) -> dict[str, FitResult]:
        """Fit several starting sets at once: one job per iteration for all of them.

        Each model keeps its own stopping rule and drops out when it stops;
        the results equal separate fits.
        """
        states = {name: _FitState(self, init, epsilon, max_iter) for name, init in inits.items()}
        results: dict[str, FitResult] = {}
        while states:
            names = list(states)
            all_stats = self.multi_cluster_stats([states[n].centres for n in names])
            for name, stats in zip(names, all_stats):
                result = states[name].advance(stats)
                if result is not None:
                    results[name] = result
                    del states[name]
        return {name: results[name] for name in inits}

    def close(self) -> None:
        """Release the cached points."""
        self.df.unpersist()
        if self._blocks is not None:
            self._blocks.unpersist()
            self._blocks = None


class _FitState:
    """The driver-side state of one fit between iterations."""

    def __init__(
        self,
        points: PointSet,
        init: Sequence[Sequence[float]],
        epsilon: float,
        max_iter: int,
        start_iteration: int = 0,
        start_cost: float | None = None,
        on_iteration: IterationHook | None = None,
    ) -> None:
        self.points = points
        self.centres = check_centroids(init, points.d)
        if points.n == 0:
            raise ValueError("there are no points to cluster")
        if max_iter <= start_iteration:
            raise ValueError("max_iter must exceed the starting iteration")
        self.epsilon = epsilon
        self.max_iter = max_iter
        self.t = start_iteration
        self.prev_cost = start_cost
        self.on_iteration = on_iteration
        self.history: list[tuple[int, float, float | None]] = []

    def advance(self, stats: list[tuple[int, float, list[float]]]) -> FitResult | None:
        """Record one iteration's statistics; the result once the fit stops."""
        self.t += 1
        cost = math.fsum(s[1] for s in stats) / self.points.n
        delta = None if self.prev_cost is None else abs(cost - self.prev_cost)
        updated = [[x / n for x in vsum] if n > 0 else list(old) for (n, _, vsum), old in zip(stats, self.centres)]
        self.history.append((self.t, cost, delta))
        if self.on_iteration is not None:
            self.on_iteration(self.t, updated, cost)
        if (delta is not None and delta <= self.epsilon) or self.t >= self.max_iter:
            return FitResult(self.points, self.centres, updated, self.history, stats)
        self.prev_cost = cost
        self.centres = updated
        return None


@dataclass
class FitResult:
    """Outcome of a fit: final centroids, last labels and cost history."""

    points: PointSet
    previous: list[list[float]]
    centroids: list[list[float]]
    history: list[tuple[int, float, float | None]]
    last_stats: list[tuple[int, float, list[float]]] = field(repr=False)

    @property
    def iterations(self) -> int:
        return self.history[-1][0]

    @property
    def final_cost(self) -> float:
        return self.history[-1][1]

    @property
    def first_cost(self) -> float:
        return self.history[0][1]

    @property
    def sizes(self) -> list[int]:
        return [s[0] for s in self.last_stats]

    def release(self) -> FitResult:
        """Drop the cached points once only driver-side results are needed."""
        self.points.close()
        return self

    def assignments(self) -> DataFrame:
        """Last iteration's labels: (id, cluster_id, sq_dist, features)."""
        return self.points.assign(self.previous)

    def relabel(self) -> DataFrame:
        """Labels against the final centroids, which may differ from the fit's."""
        return self.points.assign(self.centroids)

    def centroids_df(self, spark: SparkSession | None = None) -> DataFrame:
        spark = spark or self.points.spark
        rows = [(j, [float(x) for x in c]) for j, c in enumerate(self.centroids)]
        return spark.createDataFrame(rows, CENTROID_SCHEMA)

    def history_df(self, spark: SparkSession | None = None) -> DataFrame:
        spark = spark or self.points.spark
        return spark.createDataFrame(self.history, HISTORY_SCHEMA)

    def summary_df(self, spark: SparkSession | None = None) -> DataFrame:
        """One row per cluster: size and sse of the last labels, final centroid."""
        spark = spark or self.points.spark
        rows = [
            (j, int(n), float(sse), [float(x) for x in c])
            for j, ((n, sse, _), c) in enumerate(zip(self.last_stats, self.centroids))
        ]
        return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def kmeans_fit(
    points: DataFrame,
    init: Sequence[Sequence[float]],
    epsilon: float = 10.0,
    max_iter: int = 100,
    id_col: str | None = None,
    features: str = "features",
    durable: bool = False,
) -> FitResult:
    """Fit k-means on a (id, features) DataFrame from explicit starting centroids."""
    d = len(init[0]) if init else 0
    return PointSet(points, d, id_col, features, durable).fit(init, epsilon, max_iter)


def fit_many(
    pointset: PointSet,
    inits: dict[str, Sequence[Sequence[float]]],
    epsilon: float = 10.0,
    max_iter: int = 100,
) -> dict[str, FitResult]:
    """Several fits over one cached point set, one scan per iteration for all."""
    return pointset.fit_together(inits, epsilon, max_iter)
