"""Streams over landed export files: each export once, in day steps, with restarts."""

import datetime
import os
from collections import Counter

import numpy as np
import pytest

from sparkcluster.operators import running
from sparkcluster.operators.running import RunningCentroid, move_by_days
from sparkcluster.sources.batches import BatchTable
from sparkcluster.streaming import lines as stream

HEADER = "reputation,views,up_votes,down_votes,questions,answers,comments,badges"
CENTRES = [[0.0] * 8, [100.0] * 8]


class Landing:
    """Lands invented export files in a folder, one line a row."""

    def __init__(self, spark, root):
        self.spark, self.root, self.next_id = spark, root, 0
        os.makedirs(root / "landing")

    def land(self, export, day, values, path=None, ids=None):
        ids = ids or [self.next_id + i for i in range(len(values))]
        self.next_id = max(self.next_id, ids[-1] + 1)
        at = datetime.datetime(2026, 1, day, 7)
        rows = [(i, export, n, v, at) for n, (i, v) in enumerate(zip(ids, values, strict=True), 1)]
        name = path or export
        self.spark.createDataFrame(rows, stream.LANDED_LINE_SCHEMA).coalesce(1).write.parquet(str(self.root / "staging" / name))
        part = next(f for f in os.listdir(self.root / "staging" / name) if f.endswith(".parquet"))
        os.rename(self.root / "staging" / name / part, self.root / "landing" / f"{name}.parquet")
        return ids


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, tmp_path)


def line(x):
    return ",".join([str(x)] * 8)


def test_each_export_is_ingested_once(spark, tmp_path, landing):
    table = BatchTable(spark, str(tmp_path / "table"))

    def run():
        stream.ingest_landed_files(spark, str(tmp_path / "landing"), table, str(tmp_path / "ck"))
        return [sorted(r.line_id for r in table.read(*part).collect()) for part in (("points", stream.POINTS), ("rejected", stream.REJECTED))]

    ids = landing.land("a", 1, [HEADER, line(1), "x"])
    # the same export twice in one batch
    landing.land("a", 1, [HEADER, line(1), "x"], path="a-again", ids=ids)
    assert run() == [[1], [2]]
    # and once more, later, beside a new one whose copy kept an old time
    landing.land("a", 2, [HEADER, line(1), "x"], path="a-late", ids=ids)
    landing.land("b", 2, [line(5), HEADER, line(6)])
    os.utime(tmp_path / "landing" / "b.parquet", (1_600_000_000, 1_600_000_000))
    assert run() == [[1, 3, 5], [2]]
    assert run() == [[1, 3, 5], [2]]


def test_a_batch_that_stopped_is_done_again(spark, tmp_path, landing, monkeypatch):
    table = BatchTable(spark, str(tmp_path / "table"))
    landing.land("a", 1, [HEADER, line(1), "x"])
    commit = BatchTable.commit

    def stops(self, number, parts):
        commit(self, number, {"points": parts["points"], "rejected": parts["rejected"].select("no such column")})

    monkeypatch.setattr(BatchTable, "commit", stops)
    with pytest.raises(Exception, match="no such column"):
        stream.ingest_landed_files(spark, str(tmp_path / "landing"), table, str(tmp_path / "ck"))
    assert table.read("points", stream.POINTS).count() == 0
    monkeypatch.setattr(BatchTable, "commit", commit)
    stream.ingest_landed_files(spark, str(tmp_path / "landing"), table, str(tmp_path / "ck"))
    assert [r.line_id for r in table.read("points", stream.POINTS).collect()] == [1]


def test_labels_and_counts_by_day(spark, tmp_path, landing):
    table = BatchTable(spark, str(tmp_path / "table"))
    for day, values in ((1, [1, 2, 99]), (2, [50, 3]), (2, [98])):
        landing.land(f"users-{day}-{len(values)}", day, [HEADER, *map(line, values), "bad"])
        stream.score_landed_lines(spark, str(tmp_path / "landing"), CENTRES, table, str(tmp_path / "ck"))
    labels = table.read("labels", stream.LABELS).collect()
    # 50 is as far from both: the lower number wins
    assert Counter((r.arrived_at.day, r.cluster_id, r.sq_dist) for r in labels) == Counter(
        [(1, 0, 8.0), (1, 0, 32.0), (1, 1, 8.0), (2, 0, 20_000.0), (2, 0, 72.0), (2, 1, 32.0)]
    )
    day = datetime.date(2026, 1, 1), datetime.date(2026, 1, 2)
    assert {tuple(r) for r in stream.counts_by_day(table).collect()} == {
        (day[0], 0, 2, 20.0), (day[0], 1, 1, 8.0), (day[1], 0, 2, 10_036.0), (day[1], 1, 1, 32.0),
    }


def slow_steps(start, days):
    centres, weights, moved = np.array(start), np.zeros(len(start)), [None] * len(start)
    for day, x in days:
        labels = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        for j in set(labels.tolist()):
            own = x[labels == j]
            centres[j] = (weights[j] * centres[j] + own.sum(axis=0)) / (weights[j] + len(own))
            weights[j] += len(own)
            moved[j] = datetime.date(2026, 1, day)
    return centres, weights, moved


def test_centroids_move_day_by_day(spark, tmp_path, landing):
    """One day may come in several runs, and one run may bring several days."""
    rng = np.random.default_rng(5)
    table = BatchTable(spark, str(tmp_path / "table"))
    start = [[0.0] * 8, [60.0] * 8, [5000.0] * 8]
    days = [(d, rng.integers(0, 90, (12, 8)).astype(float)) for d in (1, 2, 3, 5)]
    files = [(d, part) for d, x in days for part in np.array_split(x, 2)]
    for run in (files[:1], files[1:4], files[4:], []):
        for i, (day, x) in enumerate(run):
            landing.land(f"users-{day}-{i}-{len(run)}", day, [HEADER, "bad", *(",".join(map(str, v)) for v in x.tolist())])
        stream.move_centroids(spark, str(tmp_path / "landing"), start, table, str(tmp_path / "ck"))
    got = stream.current_centroids(table).orderBy("cluster_id").collect()
    centres, weights, moved = slow_steps(start, days)
    assert np.allclose([r.centroid for r in got], centres)
    assert [r.points for r in got] == weights.tolist()
    assert sum(r.points for r in got) == 48
    assert [r.last_moved for r in got] == moved
    assert moved[2] is None


def test_points_of_a_past_day_count_on_the_open_one(spark):
    day = [datetime.date(2026, 1, d) for d in (1, 2)]
    points = spark.createDataFrame([(day[1], [2.0]), (day[1], [4.0])], "day date, features array<double>")
    late = spark.createDataFrame([(day[0], [6.0])], "day date, features array<double>")
    (model,) = move_by_days(move_by_days([RunningCentroid((0.0,))], points), late)
    assert model.closed() == RunningCentroid((4.0,), 3, day[1])


def test_many_days_move_centroids_in_few_passes(spark, monkeypatch):
    """Four weeks take far fewer jobs than days, and end where single days would."""
    rng = np.random.default_rng(8)
    days = [(d, rng.integers(0, 90, (30, 2)).astype(float)) for d in range(1, 29)]
    rows = [(datetime.date(2026, 1, d), v) for d, x in days for v in x.tolist()]
    points = spark.createDataFrame(rows, "day date, features array<double>").cache()
    passes = []
    monkeypatch.setattr(running, "sums_by_day", lambda *a, own=running.sums_by_day: passes.append(len(a[1])) or own(*a))
    start = [[0.0, 0.0], [60.0, 60.0], [90.0, 0.0]]
    got = [c.closed() for c in move_by_days([RunningCentroid(tuple(c)) for c in start], points)]
    centres, weights, moved = slow_steps(start, days)
    assert np.allclose([c.centroid for c in got], centres)
    assert [c.points for c in got] == weights.tolist()
    assert [c.last_moved for c in got] == moved
    assert len(passes) <= len(days) / 2
