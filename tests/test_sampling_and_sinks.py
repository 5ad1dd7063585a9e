"""Seeding, sampling, run-folder sinks, and the versioned table."""

import os

import pytest
from pyspark.sql import functions as F

from sparkcluster.operators import sampling
from sparkcluster.operators.fit import PointSet
from sparkcluster.plans.users import merge_segments
from sparkcluster.sources import sinks, versioned
from sparkcluster.sources.centroid_files import parse_centroid_lines, valid_centroid_files


def points(spark, vectors, partitions=2):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "point_id BIGINT, features ARRAY<DOUBLE>").repartition(partitions)


def test_seeds_are_distinct_input_vectors_on_any_layout(spark):
    vecs = [(1, 1)] * 100 + [(2, 2), (3, 3)]
    one = sampling.seed_vectors(points(spark, vecs, 1), 3, 7)
    many = sampling.seed_vectors(points(spark, vecs, 8), 3, 7)
    assert one == many
    assert sorted(map(tuple, one)) == [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)]


@pytest.mark.parametrize("vecs", [[(1, 1)] * 5 + [(2, 2)] * 5, [(1, 1), (2, 2)], []])
def test_too_few_distinct_vectors_is_an_error(spark, vecs):
    df = points(spark, vecs) if vecs else spark.createDataFrame([], "point_id BIGINT, features ARRAY<DOUBLE>")
    with pytest.raises(ValueError):
        sampling.seed_vectors(df, 3, 42)


def test_exact_sample_size_and_reproducibility(spark):
    df = points(spark, [(i, 0) for i in range(500)], 3)
    a = sorted(r["point_id"] for r in sampling.sample_exact(df, 50, 1).collect())
    b = sorted(r["point_id"] for r in sampling.sample_exact(df.repartition(7), 50, 1).collect())
    c = sorted(r["point_id"] for r in sampling.sample_exact(df, 50, 2).collect())
    assert len(a) == 50 and len(set(a)) == 50 and a == b and a != c
    assert sampling.sample_exact(df, 10_000, 1).count() == 500


def test_exact_sample_inclusion_is_uniform(spark):
    n_points, n, seeds = 40, 10, 400
    df = points(spark, [(i, 0) for i in range(n_points)], 2)
    keyed = df.crossJoin(spark.range(seeds).withColumnRenamed("id", "seed"))
    key = F.xxhash64(F.col("seed"), F.col("point_id"))
    from pyspark.sql import Window

    w = Window.partitionBy("seed").orderBy(key, "point_id")
    picked = keyed.withColumn("r", F.row_number().over(w)).where(F.col("r") <= n)
    counts = [r["c"] for r in picked.groupBy("point_id").agg(F.count(F.lit(1)).alias("c")).collect()]
    expected = seeds * n / n_points
    chi2 = sum((c - expected) ** 2 / expected for c in counts) + (n_points - len(counts)) * expected
    # 39 degrees of freedom: the 0.001 critical value is about 72.05.
    assert chi2 < 72.05


def test_fraction_sample_bounds(spark):
    df = points(spark, [(i, 0) for i in range(2000)], 4)
    assert sampling.sample_fraction(df, 0.0, 0).count() == 0
    assert sampling.sample_fraction(df, 1.0, 0).count() == 2000
    kept = sampling.sample_fraction(df, 0.25, 3)
    n = kept.count()
    assert abs(n - 500) <= 4 * (2000 * 0.25 * 0.75) ** 0.5 + 1
    assert sorted(r[0] for r in kept.collect()) == sorted(r[0] for r in sampling.sample_fraction(df.repartition(1), 0.25, 3).collect())


def test_first_and_smallest_distinct_vectors(spark):
    df = points(spark, [(5, 5), (5, 5), (1, 9), (0, 3), (1, 9), (2, 2)])
    assert sampling.first_distinct_vectors(df, 3, "point_id") == [[5.0, 5.0], [1.0, 9.0], [0.0, 3.0]]
    assert sampling.smallest_distinct_vectors(df, 3) == [[0.0, 3.0], [1.0, 9.0], [2.0, 2.0]]


def test_distinct_vectors_behind_many_copies(spark):
    vecs = [(1, 0)] * 3000 + [(i % 7, i % 5) for i in range(200)] + [(1, 0)] * 50
    df = points(spark, vecs, 5)
    seen = []
    for v in vecs:
        if [float(x) for x in v] not in seen:
            seen.append([float(x) for x in v])
    got = sampling.first_distinct_vectors(df, 6, "point_id")
    assert got == seen[:6]
    assert sampling.smallest_distinct_vectors(df, 6) == sorted(seen)[:6]
    want = sampling.seed_vectors(df, 6, 3)
    assert sampling.seed_vectors(df.repartition(3), 6, 3) == want
    assert len({tuple(v) for v in want}) == 6 and all(v in seen for v in want)
    with pytest.raises(ValueError):
        sampling.seed_vectors(df, 40, 3)


def test_run_folder_round_trip_and_no_overwrite(spark, tmp_path):
    groups = [(0, 0), (2, 0), (0, 2), (2, 2)]
    vecs = groups + [(x + 100, y) for x, y in groups] + [(x, y + 100) for x, y in groups]
    pts = PointSet(points(spark, vecs, 3), 2, "point_id")
    result = pts.fit([[0.0, 0.0], [100.0, 0.0], [0.0, 100.0]])
    run_dir = sinks.claim_run(spark, str(tmp_path), "2024-03-05_1709")
    labelled = result.assignments().select("point_id", "cluster_id", "features")
    a = sinks.write_assignments(labelled, run_dir)
    t = sinks.write_assignments_text(labelled, run_dir, ["point_id"])
    c = sinks.write_centroids(result.centroids_df(), run_dir)
    csv = sinks.write_centroids_csv(result.centroids_df(), run_dir)
    h = sinks.write_cost_history(result.history_df(), run_dir)
    assert spark.read.parquet(a).count() == 12
    files = sorted(f for f in os.listdir(a) if f.startswith("part-"))
    seen = []
    for f in files:
        seen += [r["cluster_id"] for r in spark.read.parquet(os.path.join(a, f)).collect()]
    assert seen == sorted(seen)
    text = sinks.read_assignment_lines(spark, t).collect()
    assert sorted((r["cluster_id"], tuple(r["features"])) for r in text) == sorted(
        (r["cluster_id"], tuple(r["features"])) for r in labelled.collect()
    )
    assert [r["centroid"] for r in spark.read.parquet(c).orderBy("cluster_id").collect()] == result.centroids
    lines = spark.read.text(csv).withColumn("file_name", F.lit("c.csv"))
    back = parse_centroid_lines(lines, 2).orderBy("cluster_id").collect()
    assert [r["centroid"] for r in back] == result.centroids and all(r["line_ok"] for r in back)
    assert [r["cost"] for r in spark.read.parquet(h).orderBy("iteration").collect()] == [4.0, 2.0]
    with pytest.raises(sinks.RunExists):
        sinks.claim_run(spark, str(tmp_path), "2024-03-05_1709")


def test_published_files_are_all_or_nothing(spark):
    # Made-up centroid files: one good, the others broken in one way each.
    rows = [
        ("ok.csv", 1, '1,"[2.0, 3.0]"'),
        ("ok.csv", 2, '0,"[1.0, 1.0]"'),
        ("ok.csv", 3, '0,"[1.0, 1.0]"'),
        ("gap.csv", 1, '0,"[1.0, 1.0]"'),
        ("gap.csv", 2, '2,"[1.0, 2.0]"'),
        ("nan.csv", 1, '0,"[nan, 1.0]"'),
        ("short.csv", 1, '0,"[1.0]"'),
        ("clash.csv", 1, '0,"[1.0, 1.0]"'),
        ("clash.csv", 2, '0,"[1.0, 2.0]"'),
        ("empty.csv", 1, "0,"),
    ]
    df = spark.createDataFrame(rows, "file_name STRING, line_no INT, value STRING")
    got = sorted((r["file_name"], r["cluster_id"], r["k"]) for r in valid_centroid_files(df, 2).collect())
    assert got == [("ok.csv", 0, 2), ("ok.csv", 1, 2)]


def test_versioned_table_publishes_whole_versions(spark, tmp_path):
    root = str(tmp_path / "t")
    versioned.publish(spark, root, spark.range(3), "a")
    p = versioned.publish(spark, root, spark.range(5), "b")
    assert versioned.publish(spark, root, spark.range(9), "b") == p
    os.makedirs(os.path.join(root, "v=000009_partial"))
    assert versioned.read_current(spark, root).count() == 5


def test_failed_publish_can_be_tried_again(spark, tmp_path):
    root = str(tmp_path / "t")
    versioned.publish(spark, root, spark.range(3), "a")
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("lost")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        versioned.publish(spark, root, failing, "b")
    assert versioned.read_current(spark, root).count() == 3
    versioned.publish(spark, root, spark.range(5), "b")
    assert versioned.read_current(spark, root).count() == 5
    assert versioned.current_version(spark, root)[:2] == (1, "b")


def test_merge_upserts_and_is_idempotent(spark):
    cur = spark.createDataFrame(
        [(1, 0, "r1", "2026-01-01 00:00:00"), (1, 2, "r0", "2025-01-01 00:00:00"), (2, 1, "r1", "2026-01-01 00:00:00")],
        "user_id BIGINT, segment INT, run_id STRING, assigned_at STRING",
    ).withColumn("assigned_at", F.col("assigned_at").cast("timestamp_ntz"))
    new = spark.createDataFrame([(2, 0, "r2", "2027-01-01 00:00:00"), (3, 1, "r2", "2027-01-01 00:00:00")],
                                "user_id BIGINT, segment INT, run_id STRING, assigned_at STRING").withColumn(
        "assigned_at", F.col("assigned_at").cast("timestamp_ntz"))
    once = merge_segments(cur, new)
    twice = merge_segments(once, new)
    got = sorted((r["user_id"], r["segment"], r["run_id"]) for r in once.collect())
    assert got == [(1, 0, "r1"), (2, 0, "r2"), (3, 1, "r2")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


@pytest.mark.parametrize("n", [0, 1, 500, 4999, 5000, 9999, 10000, 12000])
def test_large_exact_samples_match_the_top_k(spark, n):
    pts = spark.range(10000).withColumnRenamed("id", "point_id").repartition(7)
    want = sorted(r["point_id"] for r in pts.orderBy(F.xxhash64(F.lit(11), "point_id"), "point_id").limit(n).collect())
    got = sorted(r["point_id"] for r in sampling.sample_exact(pts, n, 11).collect())
    assert got == want
    assert len(got) == min(n, 10000)
