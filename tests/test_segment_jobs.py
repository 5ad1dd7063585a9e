"""Jobs over the three-segment fit, checked against a brute-force NumPy fit.

The parsed points come from ``parse_stat_lines`` (checked against reference
SQL elsewhere); the seeds and saved checkpoints are read straight from the
Parquet files, and ``brute_force.lloyd`` applies the fit rules with plain
arrays.
"""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from brute_force import lloyd, sq_dists

from sparkcluster.plans import checkpoints, segments
from sparkcluster.sources.lines import parse_stat_lines


@pytest.fixture(scope="module")
def base(sf001):
    return sf001


@pytest.fixture(scope="module")
def data(spark, base):
    rows = parse_stat_lines(spark, base).orderBy("point_id").collect()
    ids = np.array([r["point_id"] for r in rows])
    x = np.array([list(r["features"]) for r in rows], dtype=float)
    return ids, x


def seed_set(base, name):
    t = pq.read_table(os.path.join(base, "seed_sets.parquet")).to_pylist()
    rows = sorted({(r["cluster_id"], tuple(r["centroid"])) for r in t if r["set_name"] == name})
    return [list(c) for _, c in rows]


@pytest.fixture(scope="module")
def base_fit(base, data):
    return lloyd(data[1], seed_set(base, "k3_base"))


def close(a, b):
    return np.allclose(np.asarray(a, dtype=float), np.asarray(b, dtype=float), rtol=1e-9, atol=1e-9)


def test_cost_history(spark, base, base_fit):
    got = sorted(tuple(r) for r in segments.cost_history(spark, base).collect())
    want = base_fit["history"]
    assert [r[0] for r in got] == [r[0] for r in want]
    assert close([r[1] for r in got], [r[1] for r in want])
    assert got[0][2] is None and want[0][2] is None
    assert close([r[2] for r in got[1:]], [r[2] for r in want[1:]])


def test_kmeans_fit_from_other_seeds(spark, base, data):
    want = lloyd(data[1], seed_set(base, "k5_base"))
    rows = sorted(segments.kmeans_fit(spark, base, "k5_base").collect(), key=lambda r: r["cluster_id"])
    assert [r["cluster_id"] for r in rows] == list(range(5))
    assert close([list(r["centroid"]) for r in rows], want["centroids"])
    assert {r["iterations"] for r in rows} == {want["history"][-1][0]}
    assert close([rows[0]["final_cost"]], [want["history"][-1][1]])


def test_sort_assignments_orders_the_last_labels(spark, base, data, base_fit):
    rows = segments.sort_assignments(spark, base).collect()
    keys = [(r["cluster_id"], r["point_id"]) for r in rows]
    assert keys == sorted(keys)
    labels = dict(zip(data[0].tolist(), base_fit["labels"].tolist()))
    assert {r["point_id"]: r["cluster_id"] for r in rows} == labels


def test_relabel_uses_the_final_centroids(spark, base, data, base_fit):
    fresh = sq_dists(data[1], base_fit["centroids"]).argmin(axis=1)
    rows = {r["point_id"]: r for r in segments.relabel_with_final_centroids(spark, base).collect()}
    assert len(rows) == len(data[0])
    for pid, new, old in zip(data[0].tolist(), fresh.tolist(), base_fit["labels"].tolist()):
        assert rows[pid]["cluster_id"] == new
        assert rows[pid]["changed"] == (new != old)


def test_centroid_separation(spark, base, base_fit):
    c = np.array(base_fit["centroids"])
    rows = sorted(tuple(r) for r in segments.centroid_separation(spark, base).collect())
    assert [(a, b) for a, b, _ in rows] == [(0, 1), (0, 2), (1, 2)]
    assert close([s for _, _, s in rows], [((c[a] - c[b]) ** 2).sum() for a, b, _ in rows])


def test_agreement_between_seed_sets(spark, base, data, base_fit):
    alt = lloyd(data[1], seed_set(base, "k3_alt"))
    want: dict = {}
    for a, b in zip(base_fit["labels"].tolist(), alt["labels"].tolist()):
        want[(a, b)] = want.get((a, b), 0) + 1
    got = {(r["label_a"], r["label_b"]): r["points"] for r in segments.cluster_agreement_between_seed_sets(spark, base).collect()}
    assert got == want


def test_choose_k_costs(spark, base, data):
    ids, x = data
    first = []
    for v in x.tolist():
        if v not in first:
            first.append(v)
        if len(first) == 8:
            break
    rows = {r["k"]: r for r in segments.choose_k_costs(spark, base).collect()}
    assert sorted(rows) == list(range(2, 9))
    for k in range(2, 9):
        want = lloyd(x, first[:k])
        sizes = np.bincount(want["labels"], minlength=k)
        assert rows[k]["iterations"] == want["history"][-1][0]
        assert close([rows[k]["final_cost"]], [want["history"][-1][1]])
        assert rows[k]["smallest_cluster"] == sizes.min()


def test_best_of_seed_sets(spark, base, data):
    rows = segments.best_of_seed_sets(spark, base).collect()
    costs = {}
    for r in rows:
        want = lloyd(data[1], seed_set(base, r["set_name"]))
        assert r["k"] == len(want["centroids"])
        assert r["iterations"] == want["history"][-1][0]
        assert close([r["final_cost"]], [want["history"][-1][1]])
        costs[r["set_name"]] = want["history"][-1][1]
    assert {"k3_base", "k3_alt", "k5_base", "k8_base"} <= set(costs)
    assert [r["set_name"] for r in rows if r["best"]] == [min(costs, key=lambda n: (costs[n], n))]


def test_resume_continues_from_the_last_complete_iteration(spark, base, data):
    run = "2026-12-02_0300"
    saved = [r for r in checkpoints.last_complete_checkpoint(spark, base).collect() if r["run_id"] == run]
    start = saved[0]["iteration"]
    init = [list(r["centroid"]) for r in sorted(saved, key=lambda r: r["cluster_id"])]
    want = lloyd(data[1], init, start=start, start_cost=saved[0]["cost"])
    rows = sorted(checkpoints.resume_fit_from_checkpoint(spark, base).collect(), key=lambda r: r["cluster_id"])
    assert close([list(r["centroid"]) for r in rows], want["centroids"])
    assert {r["last_iteration"] for r in rows} == {want["history"][-1][0]}
    assert close([rows[0]["final_cost"]], [want["history"][-1][1]])


def test_resume_goes_on_from_what_an_earlier_resume_saved(spark, base, tmp_path):
    store = str(tmp_path / "fit_checkpoints")
    run = "2026-12-02_0300"
    whole = checkpoints.resume_fit_from_checkpoint(spark, base).collect()
    start = checkpoints.last_complete_checkpoint(spark, base).where(f"run_id = '{run}'").first()["iteration"]
    # stopped after one more iteration, then taken up again
    checkpoints.resume_fit_from_checkpoint(spark, base, run, max_iter=start + 1, store=store)
    assert checkpoints.resume_fit_from_checkpoint(spark, base, run, store=store).collect() == whole
    saved = spark.read.parquet(store)
    assert saved.columns == spark.read.parquet(f"{base}/fit_checkpoints.parquet").columns
    assert sorted({r.iteration for r in saved.collect()}) == list(range(start + 1, whole[0]["last_iteration"] + 1))
