"""Sampling, seeding and approximate jobs over the export lines.

Their rows are not fixed, so each is checked for the properties it promises
against exact answers computed in plain Python from the parsed points.
"""

import math

import numpy as np
import pytest
from brute_force import lloyd, sq_dists

from sparkcluster.plans import export_lines, segments, users
from sparkcluster.sources.lines import parse_stat_lines


@pytest.fixture(scope="module")
def base(sf001):
    return sf001


@pytest.fixture(scope="module")
def pts(spark, base):
    return {r["point_id"]: list(r["features"]) for r in parse_stat_lines(spark, base).collect()}


def test_approx_distinct_vectors(spark, base, pts):
    exact = len({tuple(v) for v in pts.values()})
    got = export_lines.approx_distinct_vectors(spark, base).collect()[0]["approx_distinct"]
    assert abs(got - exact) <= 0.05 * exact


def test_approx_quantiles_lie_near_the_exact_rank(spark, base, pts):
    ids = sorted(pts)
    x = np.array([pts[i] for i in ids])
    d = sq_dists(x, export_lines.seeds(spark, base))
    labels, best = d.argmin(axis=1), d.min(axis=1)
    rows = export_lines.approx_cluster_distance_quantiles(spark, base).collect()
    assert sorted(r["cluster_id"] for r in rows) == sorted(set(labels.tolist()))
    for r in rows:
        dists = np.sort(best[labels == r["cluster_id"]])
        n = len(dists)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            window = dists[max(0, target - 1 - slack) : min(n, target + slack)]
            assert r[col] in window.tolist()


def test_sample_exact_points(spark, base, pts):
    rows = segments.sample_exact_points(spark, base).collect()
    assert len(rows) == min(1000, len(pts))
    assert len({r["point_id"] for r in rows}) == len(rows)
    assert all(list(r["features"]) == pts[r["point_id"]] for r in rows)
    again = segments.sample_exact_points(spark, base).collect()
    assert sorted(r["point_id"] for r in again) == sorted(r["point_id"] for r in rows)
    small = segments.sample_exact_points(spark, base, n=50, seed=1).collect()
    other = segments.sample_exact_points(spark, base, n=50, seed=2).collect()
    assert len(small) == len(other) == 50
    assert {r["point_id"] for r in small} != {r["point_id"] for r in other}


def test_sample_fraction_points(spark, base, pts):
    n = len(pts)
    for f in (0.00003, 0.3):
        rows = segments.sample_fraction_points(spark, base, fraction=f).collect()
        assert abs(len(rows) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
        assert len({r["point_id"] for r in rows}) == len(rows)
        assert all(list(r["features"]) == pts[r["point_id"]] for r in rows)
    assert segments.sample_fraction_points(spark, base, fraction=0.0).count() == 0
    assert segments.sample_fraction_points(spark, base, fraction=1.0).count() == n


def test_seed_centroids(spark, base, pts):
    rows = sorted(segments.seed_centroids(spark, base).collect(), key=lambda r: r["cluster_id"])
    assert [r["cluster_id"] for r in rows] == [0, 1, 2]
    vecs = [tuple(r["centroid"]) for r in rows]
    assert len(set(vecs)) == 3
    assert set(vecs) <= {tuple(v) for v in pts.values()}
    assert [tuple(r["centroid"]) for r in sorted(segments.seed_centroids(spark, base).collect())] == sorted(vecs)


def test_kmeans_fit_random_init(spark, base, pts):
    ids = sorted(pts)
    x = np.array([pts[i] for i in ids])
    seeds = [list(r["centroid"]) for r in sorted(segments.seed_centroids(spark, base).collect())]
    want = lloyd(x, seeds)
    rows = sorted(segments.kmeans_fit_random_init(spark, base).collect(), key=lambda r: r["cluster_id"])
    assert [r["cluster_id"] for r in rows] == [0, 1, 2]
    assert sum(r["size"] for r in rows) == len(ids)
    assert [r["size"] for r in rows] == np.bincount(want["labels"], minlength=3).tolist()
    assert np.allclose([list(r["centroid"]) for r in rows], want["centroids"], rtol=1e-9)
    assert rows[0]["final_cost"] <= want["history"][0][1]
    assert rows[0]["final_cost"] == pytest.approx(want["history"][-1][1], rel=1e-9)


def test_segment_activity_from_actions(spark, base):
    feats = users.user_activity_features(spark, base).orderBy("user_id").collect()
    x = np.array([list(r["features"]) for r in feats])
    seeds = export_lines.seeds(spark, base, "act_k4")
    want = lloyd(x, seeds)
    d = sq_dists(x, want["previous"])
    rows = sorted(users.segment_activity_from_actions(spark, base).collect(), key=lambda r: r["cluster_id"])
    assert [r["cluster_id"] for r in rows] == [0, 1, 2, 3]
    for j, r in enumerate(rows):
        mask = want["labels"] == j
        assert r["size"] == int(mask.sum())
        assert r["sse"] == pytest.approx(float(d[mask, j].sum()), rel=1e-9, abs=1e-9)
        assert np.allclose(list(r["centroid"]), want["centroids"][j], rtol=1e-9)
