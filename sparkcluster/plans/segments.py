"""The clustering job over export lines, end to end, and the views of its fit.

``segment_stat_lines`` is the original job: parse the export lines, set the
invalid ones aside, fit three segments from the ``k3_base`` seeds (ε = 10,
at most 100 iterations) and write labels, centroids and cost history under
one run id. The other jobs here report on that same fit, or fit other seed
sets over the same points.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.operators import sampling
from sparkcluster.operators.centroids import CENTROID_SCHEMA
from sparkcluster.operators.fit import FitResult, PointSet, fit_many
from sparkcluster.operators.seeds import validate_seed_sets
from sparkcluster.plans.export_lines import BASE_SEEDS, points, seeds
from sparkcluster.session import fresh_dir
from sparkcluster.sources import sinks
from sparkcluster.sources.lines import STAT_DIM, quarantine_invalid_lines
from sparkcluster.sources.tables import read_table

EPSILON = 10.0
MAX_ITER = 100


def stat_points(spark: SparkSession, base: str) -> PointSet:
    """The valid export points, prepared and cached for fitting."""
    return PointSet(points(spark, base), STAT_DIM, id_col="point_id")


def base_fit(spark: SparkSession, base: str, seed_name: str = BASE_SEEDS) -> FitResult:
    """The three-segment fit from a named seed set."""
    return stat_points(spark, base).fit(seeds(spark, base, seed_name), EPSILON, MAX_ITER)


@dataclass
class RunOutputs:
    """Where one run of the job wrote its tables."""

    run_dir: str
    assignments: str
    centroids: str
    cost_history: str
    quarantine: str


def run_segment_job(
    spark: SparkSession,
    base: str,
    out_dir: str,
    run_id: str | None = None,
    seed_name: str = BASE_SEEDS,
) -> tuple[FitResult, RunOutputs]:
    """Parse, quarantine, fit and write one run under ``out_dir/run_id``.

    The run folder is claimed first: an existing run id fails before any
    work is done.
    """
    run_id = run_id or sinks.run_stamp()
    run_dir = sinks.claim_run(spark, out_dir, run_id)
    quarantine_path = os.path.join(run_dir, "quarantine")
    quarantine_invalid_lines(spark, base).write.mode("errorifexists").parquet(quarantine_path)
    result = base_fit(spark, base, seed_name)
    assignments = sinks.write_assignments(result.assignments().drop("sq_dist"), run_dir)
    centroids = sinks.write_centroids(result.centroids_df(), run_dir)
    history = sinks.write_cost_history(result.history_df(), run_dir)
    result.release()
    return result, RunOutputs(run_dir, assignments, centroids, history, quarantine_path)


def segment_stat_lines(spark: SparkSession, base: str) -> DataFrame:
    """Run the job into a fresh folder; one row per cluster: size, sse, centroid."""
    result, _ = run_segment_job(spark, base, fresh_dir(spark, "segment_stat_lines"))
    return result.summary_df()


def kmeans_fit(spark: SparkSession, base: str, seed_name: str = "k5_base") -> DataFrame:
    """Fit from a named seed set: final centroids, iteration count, final cost.

    The seed set is validated before any iteration; an invalid set fails.
    """
    table = read_table(spark, base, "seed_sets")
    verdict = validate_seed_sets(table, STAT_DIM).where(F.col("set_name") == seed_name).collect()
    if not verdict or not verdict[0]["valid"]:
        raise ValueError(f"seed set {seed_name!r} is missing or not valid")
    result = base_fit(spark, base, seed_name).release()
    return result.centroids_df().select(
        "cluster_id",
        "centroid",
        F.lit(result.iterations).cast("int").alias("iterations"),
        F.lit(result.final_cost).cast("double").alias("final_cost"),
    )


def cost_history(spark: SparkSession, base: str) -> DataFrame:
    """Cost of every iteration of the three-segment fit, with its change."""
    return base_fit(spark, base).release().history_df()


def sort_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Last-iteration labels ordered by cluster, then point id.

    The sort is range-partitioned on both keys, so a cluster holding most of
    the points is still spread over many tasks.
    """
    labelled = base_fit(spark, base).assignments().select("point_id", "cluster_id", "features")
    return sinks.sorted_assignments(labelled, ["point_id"])


def relabel_with_final_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Labels against the final centroids, and whether they differ from the fit's.

    Both labellings come from one pass over the cached points, with no join.
    """
    result = base_fit(spark, base)
    both = result.points.label_many([result.previous, result.centroids], keep=["point_id"])
    return both.select(
        "point_id",
        F.col("label_1").alias("cluster_id"),
        F.col("dist_1").alias("sq_dist"),
        (F.col("label_1") != F.col("label_0")).alias("changed"),
    )


def centroid_separation(spark: SparkSession, base: str) -> DataFrame:
    """Squared distance between every pair of final centroids."""
    cents = base_fit(spark, base).release().centroids
    rows = []
    for a in range(len(cents)):
        for b in range(a + 1, len(cents)):
            rows.append((a, b, float(sum((x - y) * (x - y) for x, y in zip(cents[a], cents[b])))))
    schema = "cluster_a INT, cluster_b INT, sq_dist DOUBLE"
    return spark.createDataFrame(rows, schema)


def cluster_agreement_between_seed_sets(spark: SparkSession, base: str) -> DataFrame:
    """Cross-tabulation of last labels of the k3_base and k3_alt fits."""
    pts = stat_points(spark, base)
    fits = fit_many(pts, {"a": seeds(spark, base, "k3_base"), "b": seeds(spark, base, "k3_alt")}, EPSILON, MAX_ITER)
    a, b = fits["a"], fits["b"]
    both = pts.label_many([a.previous, b.previous]).select(
        F.col("label_0").alias("label_a"), F.col("label_1").alias("label_b")
    )
    return both.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("points"))


def best_of_seed_sets(spark: SparkSession, base: str) -> DataFrame:
    """Fit every valid export-line seed set and mark the lowest final cost."""
    table = read_table(spark, base, "seed_sets")
    verdict = validate_seed_sets(table, STAT_DIM)
    names = [r["set_name"] for r in verdict.where("valid").where(F.col("set_name") != "act_k4").collect()]
    pts = stat_points(spark, base)
    fits = fit_many(pts, {n: seeds(spark, base, n) for n in names}, EPSILON, MAX_ITER)
    pts.close()
    rows = [(n, len(f.centroids), f.iterations, f.final_cost) for n, f in fits.items()]
    best = min(rows, key=lambda r: (r[3], r[0]))[0] if rows else None
    schema = "set_name STRING, k INT, iterations INT, final_cost DOUBLE, best BOOLEAN"
    return spark.createDataFrame([(*r, r[0] == best) for r in sorted(rows)], schema)


def choose_k_costs(spark: SparkSession, base: str, ks: range = range(2, 9)) -> DataFrame:
    """Final cost of fits with k = 2 … 8, seeded by the first distinct vectors."""
    pts = stat_points(spark, base)
    first = sampling.first_distinct_vectors(pts.with_features(), max(ks), "point_id")
    inits = {}
    for k in ks:
        if len(first) < k:
            raise ValueError(f"fewer than {k} distinct vectors")
        inits[str(k)] = first[:k]
    fits = fit_many(pts, inits, EPSILON, MAX_ITER)
    pts.close()
    rows = [(int(k), f.iterations, f.final_cost, min(f.sizes)) for k, f in fits.items()]
    schema = "k INT, iterations INT, final_cost DOUBLE, smallest_cluster BIGINT"
    return spark.createDataFrame(sorted(rows), schema)


def kmeans_fit_random_init(spark: SparkSession, base: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Fit from k distinct input vectors drawn at random, reproducibly for a seed."""
    pts = stat_points(spark, base)
    init = sampling.seed_vectors(pts.with_features(), k, seed)
    result = pts.fit(init, EPSILON, MAX_ITER).release()
    return result.summary_df().select(
        "cluster_id", "size", "centroid", F.lit(result.final_cost).cast("double").alias("final_cost")
    )


def seed_centroids(spark: SparkSession, base: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k distinct input vectors drawn at random, numbered 0 … k−1."""
    vecs = sampling.seed_vectors(points(spark, base), k, seed)
    return spark.createDataFrame([(j, v) for j, v in enumerate(vecs)], CENTROID_SCHEMA)


def sample_exact_points(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) points drawn uniformly without replacement."""
    return sampling.sample_exact(points(spark, base), n, seed, "point_id")


def sample_fraction_points(spark: SparkSession, base: str, fraction: float = 0.00003, seed: int = 0) -> DataFrame:
    """Each point kept independently with probability ``fraction``."""
    return sampling.sample_fraction(points(spark, base), fraction, seed, "point_id")


def _run_folder(spark: SparkSession, job: str) -> str:
    return sinks.claim_run(spark, fresh_dir(spark, job), sinks.run_stamp())


def write_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Write the last labels into a run folder and read them back."""
    result = base_fit(spark, base)
    labelled = result.assignments().select("point_id", "cluster_id", "features")
    path = sinks.write_assignments(labelled, _run_folder(spark, "write_assignments"))
    result.release()
    return spark.read.parquet(path)


def write_assignments_text(spark: SparkSession, base: str) -> DataFrame:
    """Write the last labels as tuple text lines and parse them back."""
    result = base_fit(spark, base)
    labelled = result.assignments().select("point_id", "cluster_id", "features")
    path = sinks.write_assignments_text(labelled, _run_folder(spark, "write_assignments_text"), ["point_id"])
    result.release()
    return sinks.read_assignment_lines(spark, path)


def write_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Write the final centroids as one sorted file and read them back."""
    path = sinks.write_centroids(base_fit(spark, base).release().centroids_df(), _run_folder(spark, "write_centroids"))
    return spark.read.parquet(path)


def write_centroids_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the final centroids as headerless CSV and parse them back."""
    from sparkcluster.sources.centroid_files import parse_centroid_lines

    path = sinks.write_centroids_csv(base_fit(spark, base).release().centroids_df(), _run_folder(spark, "write_centroids_csv"))
    lines = spark.read.text(path).withColumn("file_name", F.lit(path))
    return parse_centroid_lines(lines, STAT_DIM).select("cluster_id", "centroid")


def write_cost_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the cost history as one ordered file and read it back."""
    path = sinks.write_cost_history(base_fit(spark, base).release().history_df(), _run_folder(spark, "write_cost_history"))
    return spark.read.schema(sinks.HISTORY_READ_SCHEMA).parquet(path)
