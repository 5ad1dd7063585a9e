"""Periods and ageing fits over snapshot dates, against plain Python over the same rows."""

import datetime

import numpy as np

from sparkcluster.operators.group_fits import fit_groups, spread_groups
from sparkcluster.plans import segment_history
from sparkcluster.plans.export_lines import seeds
from sparkcluster.plans.users import published_centres
from sparkcluster.sources.tables import STAT_FIELDS, read_table
from tests.brute_force import lloyd, sq_dists


def day(n):
    return datetime.date(2026, 1, n)


def last_loads(spark, base):
    """{(user, date): counters} of the last load, complete ones only."""
    last = {}
    for r in read_table(spark, base, "user_stats").collect():
        key = r.user_id, r.snapshot_date
        if key not in last or r.loaded_at > last[key].loaded_at:
            last[key] = r
    vectors = {key: [r[c] for c in STAT_FIELDS] for key, r in last.items()}
    return {key: [float(x) for x in v] for key, v in vectors.items() if None not in v}


def test_periods(spark):
    # made-up users: one who moves away and back, one who stays, one seen once
    rows = [(1, day(1), 0), (1, day(2), 0), (1, day(5), 2), (1, day(9), 0), (2, day(3), 1), (2, day(4), 1), (3, day(7), 2)]
    labelled = spark.createDataFrame(rows[::-1], "user_id long, snapshot_date date, cluster_id int")
    got = sorted(map(tuple, segment_history.segment_periods(labelled).collect()), key=lambda r: (r[0], r[2]))
    assert got == [
        (1, 0, day(1), day(5), 2),
        (1, 2, day(5), day(9), 1),
        (1, 0, day(9), None, 1),
        (2, 1, day(3), None, 2),
        (3, 2, day(7), None, 1),
    ]


def test_last_load_decides(spark):
    # made-up loads: a correction, and one that loses a counter
    at = datetime.datetime(2026, 2, 1)
    later = at + datetime.timedelta(days=1)
    rows = [(1, day(1), at, *[1] * 8), (1, day(1), later, *[2] * 8), (1, day(2), at, *[3] * 8), (1, day(2), later, None, *[3] * 7)]
    schema = "user_id long, snapshot_date date, loaded_at timestamp, " + ", ".join(f"{c} long" for c in STAT_FIELDS)
    stats = spark.createDataFrame(rows + rows[:2], schema)
    assert [tuple(r) for r in segment_history.dated_points(stats).collect()] == [(1, day(1), [2.0] * 8)]


def test_rebuilt_history(spark, sf001):
    _, centres = published_centres(spark, sf001)
    points = sorted(last_loads(spark, sf001).items())
    labels = sq_dists(np.array([v for _, v in points]), centres).argmin(axis=1).tolist()
    want = []
    for ((user, date), _), label in zip(points, labels, strict=True):
        if want and want[-1][0] == user:
            if want[-1][1] == label:
                want[-1][4] += 1
                continue
            want[-1][3] = date
        want.append([user, label, date, None, 1])
    got = sorted((list(r) for r in segment_history.rebuild_segment_history(spark, sf001).collect()), key=lambda r: (r[0], r[2]))
    assert got == want


def test_ageing_equals_separate_fits(spark, sf001):
    dates = {}
    for (_, date), v in last_loads(spark, sf001).items():
        dates.setdefault(date, []).append(v)
    x = {d: np.sign(v) * np.log1p(np.abs(v)) for d, v in ((d, np.array(v)) for d, v in dates.items())}
    init = np.array(seeds(spark, sf001, "k3_base"))
    fits = {d: lloyd(v, np.sign(init) * np.log1p(np.abs(init)), eps=0.0001)["centroids"] for d, v in x.items()}
    cost = {(a, b): sq_dists(x[b], fits[a]).min(axis=1).mean() for a in x for b in x if a <= b}
    got = {(r.fitted_on, r.scored_on): r for r in segment_history.segment_model_ageing(spark, sf001).collect()}
    assert got.keys() == cost.keys()
    for (a, b), row in got.items():
        assert row.users == len(x[b])
        assert np.isclose(row.cost, cost[a, b])
        assert np.isclose(row.fresh_cost, cost[b, b])


def test_groups_keep_empty_clusters(spark):
    rows = [("a", [0.0]), ("a", [2.0]), ("b", [9.0]), ("b", [11.0]), ("b", [1.0])]
    points = spread_groups(spark.createDataFrame(rows, "g string, features array<double>"), "g", 1)
    assert fit_groups(points, "g", [[0.0], [10.0]], 0.0, 50) == {"a": [[1.0], [10.0]], "b": [[1.0], [10.0]]}
    assert fit_groups(points.where("g = 'c'"), "g", [[0.0], [10.0]], 0.0, 50) == {}
