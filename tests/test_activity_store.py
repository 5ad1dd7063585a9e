"""Daily merges of activity counts: repeats count once, re-runs change nothing."""

import datetime

from sparkcluster.plans.activity_store import ActivityFeatureStore, upsert_user_activity_features
from sparkcluster.plans.users import activity_features, user_activity_features


def actions(spark):
    # Invented events for the test, with a copy, odd spacing and case, and nulls.
    t = datetime.datetime
    rows = [
        (1, 10, "up_vote", t(2026, 1, 1, 4), t(2026, 1, 1, 5)),
        (1, 10, "up_vote", t(2026, 1, 1, 4), t(2026, 1, 1, 5)),  # redelivered copy
        (1, 10, "up_vote", t(2026, 1, 1, 4), t(2026, 1, 3, 1)),  # redelivered two days later
        (2, 10, " Answer", t(2026, 1, 1, 6), t(2026, 1, 1, 6)),
        (3, 11, "badge", t(2025, 12, 20, 9), t(2026, 1, 2, 1)),  # loaded late
        (4, None, "edit", t(2026, 1, 2, 1), t(2026, 1, 2, 2)),
        (5, 11, "unknown", t(2026, 1, 3, 1), t(2026, 1, 3, 2)),
        (6, -1, "EDIT ", t(2026, 1, 3, 2), t(2026, 1, 3, 3)),
        (7, 12, None, t(2026, 1, 3, 3), t(2026, 1, 3, 4)),
    ]
    schema = "action_id BIGINT, user_id BIGINT, action_type STRING, action_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    return spark.createDataFrame(rows, schema)


def table(df):
    return sorted((r["user_id"], tuple(r["features"])) for r in df.collect())


def test_daily_merges_equal_one_pass(spark, tmp_path):
    df = actions(spark)
    store = ActivityFeatureStore(spark, str(tmp_path / "store"))
    assert store.apply(df, datetime.date(2026, 1, 1))
    assert store.apply(df, datetime.date(2026, 1, 2))
    assert not store.apply(df, datetime.date(2026, 1, 2))
    assert store.apply(df, datetime.date(2026, 1, 3))
    assert not store.apply(df, datetime.date(2026, 1, 1))
    assert table(store.current()) == table(activity_features(df))
    want = {10: (1.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0), 11: (0.0,) * 7 + (1.0,), -1: (0.0,) * 5 + (1.0, 0.0, 0.0)}
    assert dict(table(store.current())) == want


def test_catch_up_batch_equals_daily_batches(spark, tmp_path):
    df = actions(spark)
    a = ActivityFeatureStore(spark, str(tmp_path / "a"))
    a.apply(df, datetime.date(2026, 1, 3))
    b = ActivityFeatureStore(spark, str(tmp_path / "b"))
    for d in (1, 2, 3):
        b.apply(df, datetime.date(2026, 1, d))
    assert table(a.current()) == table(b.current())

    def by_day(store):
        return sorted((r["loaded_day"], r["user_id"], tuple(r["features"])) for r in store.daily().collect())

    # a catch-up counts each day apart, and a redelivered event on its first day
    assert by_day(a) == by_day(b)
    assert [(d.day, user) for d, user, _ in by_day(a)] == [(1, 10), (2, 11), (3, -1)]


def test_whole_log_equals_one_count(spark, sf001):
    assert table(upsert_user_activity_features(spark, sf001)) == table(user_activity_features(spark, sf001))
