"""Scaled segments, silhouettes and renumbering against plain NumPy over the same users."""

import numpy as np
import pytest

from sparkcluster.operators.fit import PointSet
from sparkcluster.operators.matching import best_renumbering
from sparkcluster.operators.scaling import fit_scaling
from sparkcluster.operators.silhouette import mean_silhouettes
from sparkcluster.plans import scaled_users
from sparkcluster.plans.users import current_user_segments, user_points
from tests.brute_force import lloyd


@pytest.fixture(scope="module")
def users(spark, sf001):
    rows = sorted((r["user_id"], tuple(r["features"])) for r in user_points(spark, sf001).collect())
    raw = np.array([v for _, v in rows])
    y = np.sign(raw) * np.log1p(np.abs(raw))
    deviation = y.std(axis=0)
    x = np.where(deviation > 0, (y - y.mean(axis=0)) / np.where(deviation > 0, deviation, 1), 0)
    first = {}
    for i, (_, v) in enumerate(rows):
        first.setdefault(v, i)
    return [u for u, _ in rows], raw, x, list(first.values())


def slow_silhouette(x, labels):
    """Every pair of points."""
    pairs = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    values = []
    for i, own in enumerate(labels):
        same = (labels == own) & (np.arange(len(x)) != i)
        others = [pairs[i, labels == c].mean() for c in set(labels.tolist()) - {own}]
        a, b = pairs[i, same].mean() if same.any() else None, min(others, default=None)
        values.append(0 if a is None or b is None or max(a, b) == 0 else (b - a) / max(a, b))
    return np.mean(values)


def test_constant_and_negative_counters(spark):
    # invented counters: one never varies, one is negative
    rows = [([5.0, -3.0],), ([5.0, 0.0],), ([5.0, 100.0],)]
    points = spark.createDataFrame(rows, "features array<double>")
    scaling = fit_scaling(points, 2)
    got = np.array([r[0] for r in points.select(scaling.column("features")).collect()])
    y = np.array([-np.log(4), 0, np.log(101)])
    assert got[:, 0].tolist() == [0, 0, 0]
    assert np.allclose(got[:, 1], (y - y.mean()) / y.std())
    assert np.allclose(scaling.vector([5.0, -3.0]), got[0])


def test_scaled_segments(spark, sf001, users):
    _, raw, x, first = users
    want = lloyd(x, x[first[:3]], eps=0.0001)
    got = {r.cluster_id: r for r in scaled_users.segment_scaled_users(spark, sf001).collect()}
    assert sorted(got) == [0, 1, 2]
    for j, row in got.items():
        own = want["labels"] == j
        assert row["size"] == own.sum()
        assert np.allclose(row.centroid, want["centroids"][j])
        assert row.sse == pytest.approx(((x[own] - want["previous"][j]) ** 2).sum())
        assert np.allclose(row.avg_counters, raw[own].mean(axis=0))


def test_silhouette_equals_all_pairs(spark, sf001, users):
    _, _, x, first = users
    got = scaled_users.choose_k_by_silhouette(spark, sf001).orderBy("k").collect()
    want = [slow_silhouette(x, lloyd(x, x[first[:k]], eps=0.0001)["labels"]) for k in range(2, 9)]
    assert [r.k for r in got] == list(range(2, 9))
    assert np.allclose([r.silhouette for r in got], want)
    assert [r.chosen for r in got] == [i == int(np.argmax(want)) for i in range(7)]


def test_silhouette_of_lone_and_equal_points(spark):
    x = np.array([[0.0, 0.0]] * 3 + [[9.0, 9.0]] + [[4.0, 0.0], [4.0, 1.0]])
    points = PointSet(spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>"), 2)
    fits = [points.fit(init, 0.0, 2) for init in ([[0, 0], [9, 9], [4, 0]], [[0, 0], [500, 500]])]
    want = [slow_silhouette(x, lloyd(x, f.previous, max_iter=1)["labels"]) for f in fits]
    assert np.allclose(mean_silhouettes(points, fits), want)
    assert want[1] == 0


def test_renumbering_keeps_most_users():
    assert best_renumbering({(0, 2): 5, (1, 0): 3, (2, 1): 1}, 3) == (2, 0, 1)
    assert best_renumbering({(0, 7): 100, (1, 1): 1}, 3) == (0, 1, 2)
    assert best_renumbering({}, 3) == (0, 1, 2)
    # a tie: keeping 0 or giving it away helps as many users
    assert best_renumbering({(0, 0): 2, (0, 1): 2}, 2) == (0, 1)


def test_renumbered_rows(spark):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 2), (5, 2)], "user_id long, label int")
    old = spark.createDataFrame([(1, 1), (2, 1), (3, 5), (4, 0), (9, 2)], "user_id long, previous_segment int")
    got = sorted(map(tuple, scaled_users.renumbered(labels, old, 3).collect()))
    assert got == [(1, 0, 1, 1), (2, 0, 1, 1), (3, 1, 2, 5), (4, 2, 0, 0), (5, 2, 0, None)]


def test_renumbered_refit(spark, sf001, users):
    ids, _, x, first = users
    labels = lloyd(x, x[first[:3]], eps=0.0001)["labels"].tolist()
    old = {r.user_id: r.segment for r in current_user_segments(spark, sf001).collect()}
    shared = {}
    for user, label in zip(ids, labels, strict=True):
        shared[label, old.get(user)] = shared.get((label, old.get(user)), 0) + 1
    numbers = best_renumbering(shared, 3)
    got = {tuple(r) for r in scaled_users.renumber_refitted_segments(spark, sf001).collect()}
    assert got == {(u, label, numbers[label], old.get(u)) for u, label in zip(ids, labels, strict=True)}
