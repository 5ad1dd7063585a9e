"""Forecasts of silence: what they may know, and how good they are."""

import datetime

import pytest
from pyspark.sql import functions as F

from sparkcluster.plans import silent_users
from sparkcluster.plans.users import ACTION_TYPES, action_kind

SCHEMA = "action_id long, user_id long, action_type string, action_at timestamp, loaded_at timestamp"


def events(*rows):
    """Made-up events from (user, month, day, days until loaded)."""
    at = [(u, datetime.datetime(2026, m, d), late) for u, m, d, late in rows]
    return [(i, u, "answer", t, t + datetime.timedelta(days=late)) for i, (u, t, late) in enumerate(at)]


def test_measures(spark):
    rows = events((1, 11, 5, 0), (1, 11, 6, 0), (1, 9, 1, 0), (1, 10, 2, 0), (2, 10, 3, 0), (3, 11, 30, 9), (4, 10, 30, 9), (5, 9, 1, 0), (6, 12, 1, 0))
    found = silent_users.activity_before(spark.createDataFrame(rows * 2, SCHEMA), datetime.date(2026, 12, 1))
    got = {(r.user_id, r.forecast): (round(2.718281828**r.events - 1), r.active_months, r.silent) for r in found.collect()}
    assert got.pop((1, True))[:2] == (4, 3)
    assert got.pop((4, True), None) is None
    assert got == {(1, False): (2, 2, 0), (2, False): (1, 1, 1)}


def test_nothing_to_learn_from(spark):
    got = silent_users.silent_probabilities(spark.createDataFrame(events((1, 11, 5, 0)), SCHEMA))
    assert [tuple(r) for r in got.collect()] == [(1, 0.5)]
    assert silent_users.silent_probabilities(spark.createDataFrame([], SCHEMA)).collect() == []


def test_forecasts(spark, sf01):
    actions = spark.read.parquet(f"{sf01}/user_actions.parquet")
    got = {r.user_id: r.p_silent for r in silent_users.predict_silent_users(spark, sf01).collect()}
    counted = actions.where(action_kind().isin(*ACTION_TYPES) & F.col("user_id").isNotNull())
    known = counted.where("action_at < '2026-12-01' AND loaded_at < '2026-12-01'")
    assert got.keys() == {r.user_id for r in known.where("action_at >= '2026-11-01'").select("user_id").distinct().collect()}
    active = {r.user_id for r in counted.where("action_at >= '2026-12-01' AND action_at < '2027-01-01'").select("user_id").distinct().collect()}
    silent = sum(u not in active for u in got) / len(got)
    error = sum((p - (u not in active)) ** 2 for u, p in got.items()) / len(got)
    assert error < 0.94 * silent * (1 - silent)
    # later events gone, rows repeated and in another order
    other = known.unionByName(known.limit(500)).orderBy(F.rand(3))
    again = {r.user_id: r.p_silent for r in silent_users.silent_probabilities(other).collect()}
    assert again == pytest.approx(got, abs=1e-6)
