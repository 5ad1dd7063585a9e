"""Jobs over the exported counter lines and the named seed sets.

Every job reads the ``stat_lines`` table (and ``seed_sets`` where it needs
centroids) from the folder it is given, parses the valid lines into
8-dimensional points whose id is the line id, and works on those points.
The seed set ``k3_base`` is the standard three-segment start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparkcluster.operators import assign as A
from sparkcluster.operators import stats as S
from sparkcluster.operators.centroids import seed_set
from sparkcluster.session import fresh_dir
from sparkcluster.sources import lines as lines_mod
from sparkcluster.sources.lines import STAT_DIM, parse_stat_lines
from sparkcluster.sources.tables import STAT_FIELDS, read_table

BASE_SEEDS = "k3_base"


def points(spark: SparkSession, base: str) -> DataFrame:
    """Valid export lines as (point_id, features)."""
    return parse_stat_lines(spark, base)


def seeds(spark: SparkSession, base: str, name: str = BASE_SEEDS, dim: int = STAT_DIM) -> list[list[float]]:
    """A named, validated seed set."""
    return seed_set(spark, read_table(spark, base, "seed_sets", "set_name", "cluster_id", "centroid"), name, dim)


def scored(spark: SparkSession, base: str) -> DataFrame:
    """Points labelled against the base seeds: point_id, features, cluster_id, sq_dist."""
    return A.assign_nearest(points(spark, base), seeds(spark, base))


def centroid_distances(spark: SparkSession, base: str) -> DataFrame:
    """Squared distance from every point to every base seed (points × k rows)."""
    return A.centroid_distances(points(spark, base), seeds(spark, base)).select("point_id", "cluster_id", "sq_dist")


def assign_nearest(spark: SparkSession, base: str) -> DataFrame:
    """Nearest base seed and its squared distance for every point."""
    return scored(spark, base).select("point_id", "cluster_id", "sq_dist")


def label_points(spark: SparkSession, base: str) -> DataFrame:
    """Every point with its nearest base seed and its features."""
    return A.label_points(scored(spark, base)).select("point_id", "cluster_id", "features")


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Points per cluster under the base seeds."""
    return S.cluster_sizes(scored(spark, base))


def cluster_sse(spark: SparkSession, base: str) -> DataFrame:
    """Summed squared distance per cluster under the base seeds."""
    return S.cluster_sse(scored(spark, base))


def cluster_vector_sums(spark: SparkSession, base: str) -> DataFrame:
    """Element-wise vector sum per cluster under the base seeds."""
    return S.cluster_vector_sums(scored(spark, base), STAT_DIM)


def cluster_totals(spark: SparkSession, base: str) -> DataFrame:
    """Count and vector sum per cluster under the base seeds."""
    return S.cluster_totals(scored(spark, base), STAT_DIM)


def mean_cost(spark: SparkSession, base: str) -> DataFrame:
    """Point count and mean squared distance to the nearest base seed."""
    return S.mean_cost(scored(spark, base))


def update_centroids(spark: SparkSession, base: str) -> DataFrame:
    """One centroid update from the base seeds; empty clusters keep their seed."""
    return S.update_centroids(spark, scored(spark, base), seeds(spark, base))


def ambiguous_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Nearest and runner-up seed per point, flagging labels rounding could flip."""
    ranked = A.flag_ambiguous(A.two_nearest(points(spark, base), seeds(spark, base)))
    return ranked.select("point_id", "cluster_id", "runner_up", "d1", "d2", "margin", "ambiguous")


def points_beyond_ceiling(spark: SparkSession, base: str) -> DataFrame:
    """Points the original fixed search ceiling would have mislabelled."""
    far = A.beyond_ceiling(points(spark, base), seeds(spark, base))
    return far.select("point_id", "min_sq_dist", "nearest")


def cluster_outliers(spark: SparkSession, base: str, per_cluster: int = 10) -> DataFrame:
    """The points farthest from their seed in each cluster, ranked.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle, so each task sends at most n rows per cluster however
    large the cluster is.
    """
    w = Window.partitionBy("cluster_id").orderBy(F.col("sq_dist").desc(), F.col("point_id").asc())
    ranked = scored(spark, base).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= per_cluster).select(
        "cluster_id", F.col("rank").cast("int").alias("rank"), "point_id", "sq_dist", "features"
    )


def approx_cluster_distance_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of squared distance per cluster.

    ``percentile_approx`` keeps a bounded sketch per cluster and merges the
    partial sketches, so no cluster is ever gathered into one task; with
    ``accuracy`` 10 000 the rank error is at most n / 10 000.
    """
    return scored(spark, base).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sq_dist", 0.5, accuracy).alias("p50"),
        F.percentile_approx("sq_dist", 0.9, accuracy).alias("p90"),
    )


def distinct_vector_count(spark: SparkSession, base: str) -> DataFrame:
    """Valid point count and the number of distinct vectors among them.

    Grouping on the vector with a partial aggregate first collapses hot
    vectors (such as the inactive-account vector) before the shuffle.
    """
    per_vector = points(spark, base).groupBy("features").agg(F.count(F.lit(1)).alias("n"))
    return per_vector.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("points"),
        F.count(F.lit(1)).alias("distinct_vectors"),
    )


def approx_distinct_vectors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct vector count, in one pass.

    The vector is hashed element-wise as doubles, so repeated vectors never
    raise the estimate; rsd 0.01 keeps the error far inside 5 %. A negative
    zero is hashed as zero, since the two compare equal.
    """
    elems = [F.col("features").getItem(i) for i in range(STAT_DIM)]
    key = F.xxhash64(*[F.when(x == 0.0, F.lit(0.0)).otherwise(x) for x in elems])
    return points(spark, base).agg(F.approx_count_distinct(key, rsd).cast("long").alias("approx_distinct"))


def duplicate_vector_counts(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The most repeated vectors with their count and share of all points.

    The point count is one scalar job; the ranking is a grouped aggregate
    followed by a top-k, so only ``top`` rows per task move at the end.
    """
    pts = points(spark, base)
    total = pts.count()
    per_vector = pts.groupBy("features").agg(F.count(F.lit(1)).alias("points"))
    top_rows = per_vector.where(F.col("points") >= 2).orderBy(F.col("points").desc(), F.col("features").asc()).limit(top)
    return top_rows.select("features", "points", (F.col("points") / F.lit(float(max(total, 1)))).alias("share"))


def feature_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per counter: min, max, mean, population stddev and share of zeros.

    One global aggregate computes all 8 × 5 statistics in a single pass; the
    one result row is then unpivoted into a row per dimension.
    """
    pts = points(spark, base)
    aggs = []
    for i in range(STAT_DIM):
        x = F.col("features").getItem(i)
        aggs += [
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_pop(x).alias(f"sd{i}"),
            F.avg((x == 0).cast("double")).alias(f"zero{i}"),
        ]
    wide = pts.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("dim"),
                F.lit(name).alias("name"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"zero{i}").alias("zero_share"),
            )
            for i, name in enumerate(STAT_FIELDS)
        ]
    )
    return wide.select(F.inline(rows))


def scan_stat_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every export line as it is, headers and junk included."""
    return lines_mod.scan_stat_lines(spark, base)


def stat_lines_without_headers(spark: SparkSession, base: str) -> DataFrame:
    """Every export line that is not a header, unchanged."""
    return lines_mod.drop_header_lines(lines_mod.scan_stat_lines(spark, base))


def ingest_stat_lines(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the export lines into a fresh folder; return the point table."""
    out = fresh_dir(spark, "ingest_stat_lines")
    points_path, _ = lines_mod.ingest_lines(spark, lines_mod.scan_stat_lines(spark, base), out)
    return spark.read.parquet(points_path)
