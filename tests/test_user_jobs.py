"""User segment jobs, checked against plain Python over the same inputs.

``latest_user_stats``, ``current_user_segments`` and
``parse_published_centroids`` are checked against reference SQL elsewhere;
here they supply the inputs, and the fits, merges and counts are redone with
NumPy and dictionaries.
"""

import glob
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from brute_force import lloyd, sq_dists

from sparkcluster.plans import users
from sparkcluster.session import work_root
from sparkcluster.sources import versioned
from sparkcluster.sources.centroid_files import parse_published_centroids
from sparkcluster.sources.tables import STAT_FIELDS


@pytest.fixture(scope="module")
def base(sf001):
    return sf001


@pytest.fixture(scope="module")
def latest(spark, base):
    return {r["user_id"]: r for r in users.latest_user_stats(spark, base).collect()}


@pytest.fixture(scope="module")
def complete(latest):
    ids = sorted(u for u, r in latest.items() if all(r[c] is not None for c in STAT_FIELDS))
    x = np.array([[float(latest[u][c]) for c in STAT_FIELDS] for u in ids])
    return ids, x


@pytest.fixture(scope="module")
def user_fit(base, complete):
    t = pq.read_table(os.path.join(base, "seed_sets.parquet")).to_pylist()
    seeds = [list(c) for _, c in sorted({(r["cluster_id"], tuple(r["centroid"])) for r in t if r["set_name"] == "k3_base"})]
    return lloyd(complete[1], seeds)


@pytest.fixture(scope="module")
def new_rows(complete, user_fit):
    return dict(zip(complete[0], user_fit["labels"].tolist()))


def test_segment_latest_user_stats(spark, base, complete, user_fit):
    rows = {r["user_id"]: r for r in users.segment_latest_user_stats(spark, base).collect()}
    assert sorted(rows) == complete[0]
    d = sq_dists(complete[1], user_fit["previous"])
    for i, (u, label) in enumerate(zip(complete[0], user_fit["labels"].tolist())):
        assert rows[u]["segment"] == label
        assert rows[u]["sq_dist"] == pytest.approx(d[i, label], rel=1e-12, abs=1e-9)


def test_runs_share_a_segment_table(spark, base, complete, tmp_path):
    table = str(tmp_path / "user_segments")
    for _ in range(2):
        users.segment_latest_user_stats(spark, base, table)
    merged = versioned.read_current(spark, table)
    assert {r["user_id"] for r in merged.where(merged.run_id == users.NEW_RUN_ID).collect()} == set(complete[0])
    assert merged.count() == merged.select("user_id").distinct().count()


def test_merge_user_segments(spark, base, new_rows):
    current = {r["user_id"]: r for r in users.current_user_segments(spark, base).collect()}
    rows = users.merge_user_segments(spark, base).collect()
    got = {r["user_id"]: (r["segment"], r["run_id"], r["assigned_at"]) for r in rows}
    assert len(got) == len(rows)
    assert set(got) == set(current) | set(new_rows)
    for u, (seg, run, at) in got.items():
        if u in new_rows:
            assert (seg, run, at.isoformat()) == (new_rows[u], users.NEW_RUN_ID, users.NEW_RUN_AT.isoformat())
        else:
            c = current[u]
            assert (seg, run, at) == (c["segment"], c["run_id"], c["assigned_at"])


def test_segment_migration(spark, base, new_rows):
    old = {r["user_id"]: r["segment"] for r in users.current_user_segments(spark, base).collect()}
    want: dict = {}
    for u in set(old) | set(new_rows):
        key = (old.get(u), new_rows.get(u))
        want[key] = want.get(key, 0) + 1
    got = {(r["old_segment"], r["new_segment"]): r["users"] for r in users.segment_migration(spark, base).collect()}
    assert got == want


def test_segment_profiles(spark, base, latest, new_rows):
    rows = {r["segment"]: r for r in users.segment_profiles(spark, base).collect()}
    for seg in set(new_rows.values()):
        members = [latest[u] for u, s in new_rows.items() if s == seg]
        assert rows[seg]["users"] == len(members)
        for c in STAT_FIELDS:
            assert rows[seg][f"avg_{c}"] == pytest.approx(np.mean([m[c] for m in members]), rel=1e-12)
        days = [(m["snapshot_date"] - m["created_at"].date()).days for m in members]
        assert rows[seg]["avg_account_days"] == pytest.approx(np.mean(days), rel=1e-12)
    assert set(rows) == set(new_rows.values())


def test_assign_users_to_published_segments(spark, base, complete):
    valid = parse_published_centroids(spark, base).collect()
    newest = max(r["file_name"] for r in valid)
    centres = [list(r["centroid"]) for r in sorted((r for r in valid if r["file_name"] == newest), key=lambda r: r["cluster_id"])]
    d = sq_dists(complete[1], centres)
    rows = {r["user_id"]: r for r in users.assign_users_to_published_segments(spark, base).collect()}
    assert sorted(rows) == complete[0]
    for i, u in enumerate(complete[0]):
        assert rows[u]["cluster_id"] == int(d[i].argmin())
        assert rows[u]["sq_dist"] == pytest.approx(d[i].min(), rel=1e-12, abs=1e-9)
        assert rows[u]["file_name"] == newest


def test_export_user_stats_csv(spark, base, latest):
    want = sorted(
        ",".join(str(int(r[c])) for c in STAT_FIELDS)
        for r in latest.values()
        if all(r[c] is not None for c in STAT_FIELDS)
    )
    got = sorted(r["value"] for r in users.export_user_stats_csv(spark, base).collect())
    assert got == want
    header = ",".join(STAT_FIELDS)
    files = glob.glob(os.path.join(work_root(spark), "jobs", "export_user_stats_csv", "*", "export", "part-*"))
    assert files
    for path in files:
        with open(path) as f:
            assert f.readline().rstrip("\n") == header
