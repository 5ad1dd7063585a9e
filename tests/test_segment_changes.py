"""Moves between segments, on invented histories and against a plain count."""

import datetime
from collections import Counter, defaultdict

import numpy as np

from sparkcluster.plans.segment_changes import monthly_segment_transitions, segment_changes, transitions
from sparkcluster.plans.users import ACTION_TYPES
from tests.brute_force import lloyd


def day(month, number=1):
    return datetime.date(2026, month, number)


def test_changes_between_runs(spark):
    t = datetime.datetime
    rows = [
        # there and back again is two changes
        (1, "a", 0, t(2026, 1, 1)), (1, "b", 1, t(2026, 2, 1)), (1, "c", 0, t(2026, 3, 1)),
        # a repeated row is one row
        (2, "a", 2, t(2026, 1, 1)), (2, "a", 2, t(2026, 1, 1)), (2, "c", 1, t(2026, 3, 1)), (2, "c", 1, t(2026, 3, 1)),
        (3, "b", 1, t(2026, 2, 1)),
        # two runs at one time follow each other by their names
        (4, "b", 1, t(2026, 2, 1)), (4, "a", 0, t(2026, 2, 1)), (4, "c", 1, t(2026, 3, 1)),
    ]
    table = spark.createDataFrame(rows, "user_id long, run_id string, segment int, assigned_at timestamp_ntz").repartition(3)
    assert sorted(map(tuple, segment_changes(table).collect())) == [(1, 3, 2), (2, 2, 1), (3, 1, 0), (4, 3, 1)]


def test_users_who_appear_pause_and_return(spark):
    panel = [(1, day(1), 0), (1, day(2), 1), (1, day(4), 1), (2, day(2), 2), (3, day(4), 0), (4, day(1), 0), (4, day(2), 1), (4, day(3), 1), (4, day(4), 1)]
    table = spark.createDataFrame(panel, "user_id long, month date, segment int").repartition(4)
    assert {tuple(r) for r in transitions(table).collect()} == {
        (day(2), 0, 1, 2),
        (day(2), None, 2, 1),
        (day(3), 1, None, 1),
        (day(3), 2, None, 1),
        (day(3), 1, 1, 1),
        (day(4), None, 1, 1),
        (day(4), None, 0, 1),
        (day(4), 1, 1, 1),
    }


def test_transitions_of_the_activity_log(spark, sf001):
    counts, seen = defaultdict(lambda: [0] * 8), set()
    for r in spark.read.parquet(f"{sf001}/user_actions.parquet").collect():
        kind = (r.action_type or "").strip().lower()
        if r.action_id not in seen and r.user_id is not None and kind in ACTION_TYPES:
            counts[r.user_id, day(r.action_at.month)][ACTION_TYPES.index(kind)] += 1
        seen.add(r.action_id)
    keys = sorted(counts)
    start = [r.centroid for r in spark.read.parquet(f"{sf001}/seed_sets.parquet").where("set_name = 'act_k4'").orderBy("cluster_id").collect()]
    labels = lloyd(np.log1p(np.array([counts[k] for k in keys])), np.log1p(np.array(start)), eps=0.0001)["labels"].tolist()
    segment = dict(zip(keys, labels, strict=True))
    months = sorted({m for _, m in keys})
    wanted = Counter()
    for before, month in zip(months[:-1], months[1:], strict=True):
        for user in {u for u, m in keys if m in (before, month)}:
            wanted[month, segment.get((user, before)), segment.get((user, month))] += 1
    assert {tuple(r[:3]): r.users for r in monthly_segment_transitions(spark, sf001).collect()} == wanted
