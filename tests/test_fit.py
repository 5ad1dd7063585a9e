"""Fits from explicit seeds on small hand-made point sets, worked out by hand."""

import math

import pytest

from sparkcluster.operators.centroids import InvalidCentroids
from sparkcluster.operators.fit import PointSet, fit_many


def points(spark, vectors, partitions=2):
    rows = [(i, [float(x) for x in (v if isinstance(v, (list, tuple)) else [v])]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "point_id BIGINT, features ARRAY<DOUBLE>").repartition(partitions)


def fit(spark, vectors, seeds, **kw):
    d = len(seeds[0]) if isinstance(seeds[0], (list, tuple)) else 1
    init = [list(s) if isinstance(s, (list, tuple)) else [float(s)] for s in seeds]
    pts = PointSet(points(spark, vectors), d, id_col="point_id")
    return pts.fit(init, kw.get("epsilon", 10.0), kw.get("max_iter", 100))


def labels(result):
    rows = result.assignments().orderBy("point_id").collect()
    return [r["cluster_id"] for r in rows]


def relabels(result):
    rows = result.relabel().orderBy("point_id").collect()
    return [r["cluster_id"] for r in rows]


def costs(result):
    return [c for _, c, _ in result.history]


def approx(xs):
    return pytest.approx(xs, rel=1e-9, abs=1e-12)


GROUPS = [(0, 0), (2, 0), (0, 2), (2, 2)]


def test_three_clear_groups(spark):
    vecs = GROUPS + [(x + 100, y) for x, y in GROUPS] + [(x, y + 100) for x, y in GROUPS]
    r = fit(spark, vecs, [(0, 0), (100, 0), (0, 100)])
    assert costs(r) == approx([4.0, 2.0])
    assert r.centroids == [[1.0, 1.0], [101.0, 1.0], [1.0, 101.0]]
    assert labels(r) == [0] * 4 + [1] * 4 + [2] * 4
    assert r.history[0][2] is None and r.history[1][2] == pytest.approx(2.0)


def test_points_change_cluster(spark):
    r = fit(spark, [0, 10, 20, 100, 110, 120], [0, 10])
    assert costs(r) == approx([5050.0, 2516 / 3, 200 / 3, 200 / 3])
    assert r.centroids == [[10.0], [110.0]]
    assert labels(r) == [0, 0, 0, 1, 1, 1]


def test_tie_goes_to_lower_index(spark):
    r = fit(spark, [0, 5, 10], [10, 0])
    assert costs(r) == approx([25 / 3, 25 / 6])
    assert r.centroids == [[7.5], [0.0]]
    assert labels(r) == [1, 0, 0]


def test_labels_lag_final_centroids(spark):
    r = fit(spark, [0, 1, 2, 6], [0, 1])
    assert costs(r) == approx([6.5, 2.75])
    assert r.centroids == [[0.5], [4.0]]
    assert labels(r) == [0, 0, 1, 1]
    assert relabels(r) == [0, 0, 0, 1]


def test_empty_cluster_keeps_its_centroid(spark):
    r = fit(spark, [0, 8, 8, 8, 8, 10, 18, 20], [0, 18, 20])
    assert costs(r) == approx([40.0, 8.52, 8.0])
    assert r.centroids == [[7.0], [14.0], [19.0]]
    assert labels(r) == [0, 0, 0, 0, 0, 0, 2, 2]
    assert r.sizes == [6, 0, 2]


def test_far_point_has_no_ceiling(spark):
    r = fit(spark, [0, 1, 2, 1_000_000], [0, 1, 2])
    assert costs(r) == approx([249999000001.0, 62499750000.5, 0.125, 0.125])
    assert r.centroids == [[0.0], [1.5], [1_000_000.0]]
    assert labels(r) == [0, 1, 1, 2]


def test_change_equal_to_epsilon_stops(spark):
    r = fit(spark, [(0, 0), (6, 2)], [(0, 0)])
    assert costs(r) == approx([20.0, 10.0])
    assert r.centroids == [[3.0, 1.0]]
    assert labels(r) == [0, 0]


def test_first_cost_never_stops_the_run(spark):
    r = fit(spark, [(0, 0), (400, 200)], [(0, 0)])
    assert costs(r) == approx([100000.0, 50000.0, 50000.0])
    assert r.centroids == [[200.0, 100.0]]


def test_max_iter_caps_the_run(spark):
    r = fit(spark, [0, 10, 20, 100, 110, 120], [0, 10], max_iter=2)
    assert costs(r) == approx([5050.0, 2516 / 3])
    assert r.iterations == 2


def test_summary_matches_labels(spark):
    vecs = [0, 8, 8, 8, 8, 10, 18, 20]
    r = fit(spark, vecs, [0, 18, 20])
    rows = {row["cluster_id"]: row for row in r.summary_df().collect()}
    assert sum(row["size"] for row in rows.values()) == len(vecs)
    assert rows[1]["size"] == 0 and rows[1]["sse"] == 0.0 and rows[1]["centroid"] == [14.0]
    assigned = r.assignments().collect()
    for j in rows:
        mine = [row["sq_dist"] for row in assigned if row["cluster_id"] == j]
        assert math.isclose(sum(mine), rows[j]["sse"], rel_tol=1e-12, abs_tol=1e-12)


def test_cost_never_rises_and_centroids_are_means(spark):
    vecs = [((i * 37) % 101, (i * 53) % 89) for i in range(300)]
    r = fit(spark, vecs, [(0, 0), (50, 50), (100, 0)], epsilon=0.0, max_iter=30)
    cs = costs(r)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(cs, cs[1:]))
    rows = r.assignments().collect()
    for j, c in enumerate(r.centroids):
        mine = [row["features"] for row in rows if row["cluster_id"] == j]
        if mine:
            mean = [sum(v[i] for v in mine) / len(mine) for i in range(2)]
            assert c == pytest.approx(mean, rel=1e-9)


def test_partitioning_does_not_change_the_fit(spark):
    vecs = [((i * 37) % 101, (i * 53) % 89) for i in range(200)]
    seeds = [[0.0, 0.0], [50.0, 50.0], [100.0, 0.0]]
    a = PointSet(points(spark, vecs, 1), 2, "point_id").fit(seeds)
    b = PointSet(points(spark, vecs, 7), 2, "point_id").fit(seeds)
    assert a.iterations == b.iterations
    for x, y in zip(a.centroids, b.centroids):
        assert x == pytest.approx(y, rel=1e-12)


def test_fits_side_by_side_equal_fits_alone(spark):
    vecs = [0, 10, 20, 100, 110, 120]
    pts = PointSet(points(spark, vecs), 1, "point_id")
    many = fit_many(pts, {"a": [[0.0], [10.0]], "b": [[10.0], [0.0]]})
    assert many["a"].centroids == [[10.0], [110.0]]
    assert many["b"].centroids == [[110.0], [10.0]]


@pytest.mark.parametrize(
    "seeds",
    [
        [[0.0, 0.0], [0.0, 0.0]],  # two equal centroids
        [[0.0, 0.0], [1.0]],  # different lengths
        [[0.0, float("nan")]],  # not finite
        [],
    ],
)
def test_invalid_seeds_fail_before_any_iteration(spark, seeds):
    pts = PointSet(points(spark, [(0, 0), (1, 1)]), 2, "point_id")
    with pytest.raises(InvalidCentroids):
        pts.fit(seeds)


def test_points_of_the_wrong_length_fail(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], "point_id BIGINT, features ARRAY<DOUBLE>")
    with pytest.raises(Exception, match="finite numbers"):
        PointSet(df, 2, "point_id")


def test_invalid_points_can_be_dropped(spark):
    df = spark.createDataFrame(
        [(0, [1.0, 2.0]), (1, [1.0]), (2, [float("inf"), 0.0]), (3, None), (4, [3.0, None])],
        "point_id BIGINT, features ARRAY<DOUBLE>",
    )
    assert PointSet(df, 2, "point_id", on_invalid="drop").n == 1


def test_wide_vectors_use_the_array_form(spark):
    d = 200
    vecs = [[float((i * 7 + j) % 5) for j in range(d)] for i in range(30)]
    seeds = [vecs[0], vecs[1], vecs[2]]
    r = PointSet(points(spark, vecs), d, "point_id").fit(seeds)
    rows = r.assignments().collect()
    for row in rows:
        dists = [sum((a - b) ** 2 for a, b in zip(row["features"], c)) for c in r.previous]
        assert row["cluster_id"] == dists.index(min(dists))


def test_joint_fits_equal_separate_fits(spark):
    vecs = [((i * 37) % 101, (i * 53) % 89) for i in range(300)]
    pts = PointSet(points(spark, vecs, 3), 2, "point_id")
    inits = {
        "two": [[0.0, 0.0], [100.0, 80.0]],
        "three": [[0.0, 0.0], [50.0, 50.0], [100.0, 0.0]],
        "four": [[0.0, 0.0], [0.0, 80.0], [100.0, 0.0], [100.0, 80.0]],
    }
    joint = pts.fit_together(inits, epsilon=0.5, max_iter=40)
    for name, init in inits.items():
        alone = pts.fit(init, epsilon=0.5, max_iter=40)
        assert joint[name].iterations == alone.iterations
        assert joint[name].sizes == alone.sizes
        for x, y in zip(joint[name].centroids, alone.centroids):
            assert x == pytest.approx(y, rel=1e-12)


def test_many_wide_models_share_each_pass(spark, monkeypatch):
    d = 40
    vecs = [[float((i * 7 + j * j) % 11) for j in range(d)] for i in range(60)]
    pts = PointSet(points(spark, vecs, 3), d, "point_id")
    inits = {str(k): vecs[:k] for k in range(2, 9)}
    alone = pts.fit(inits["8"], epsilon=0.0, max_iter=5)
    monkeypatch.setattr(PointSet, "cluster_stats", None)
    joint = pts.fit_together(inits, epsilon=0.0, max_iter=5)["8"]
    assert joint.sizes == alone.sizes
    assert joint.final_cost == pytest.approx(alone.final_cost, rel=1e-12)
