"""Typical words of segments against plain Python."""

import math

import regex

from sparkcluster.plans import segment_words
from sparkcluster.plans.users import current_user_segments, latest_user_stats


def slow_words(profiles, best=20):
    users = [(s, set(regex.findall(r"[\p{L}\p{M}\p{N}]+", t.lower()))) for s, t in profiles if t is not None]
    rows = []
    for segment in sorted({s for s, _ in users}):
        own = [w for s, w in users if s == segment]
        others = [w for s, w in users if s != segment]
        found = []
        for word in set().union(*own) if others else ():
            a, b = sum(word in w for w in own), sum(word in w for w in others)
            n, m = len(own), len(others)
            if a * m > b * n:
                q = (a + b) / (n + m)
                found.append((-(a / n - b / m) / math.sqrt(q * (1 - q) * (1 / n + 1 / m)), word, a, b))
        rows += [(segment, i, word, a, b, -z) for i, (z, word, a, b) in enumerate(sorted(found)[:best], 1)]
    return rows


def check(got, want):
    got = sorted(map(tuple, got.collect()))
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert all(math.isclose(a[5], b[5], rel_tol=1e-9) for a, b in zip(got, want, strict=True))


def test_odd_profiles(spark):
    # made-up profiles with marks, digits, repeated words, no words and no text
    profiles = [
        (0, "Data, data; DATA!"), (0, "naïve été 42"), (0, ""), (0, None),
        (1, "data-team"), (1, "team 数据 𝒳y"), (1, "..."), (2, None), (2, "team"),
    ]
    df = spark.createDataFrame(profiles, "segment int, text string")
    check(segment_words.typical_words(df), slow_words(profiles))
    check(segment_words.typical_words(df, 2), slow_words(profiles, 2))
    assert segment_words.typical_words(df.where("segment = 0")).collect() == []


def test_segment_profile_words(spark, sf01):
    about = {r.user_id: r.about_me for r in latest_user_stats(spark, sf01).select("user_id", "about_me").collect()}
    profiles = [(r.segment, about[r.user_id]) for r in current_user_segments(spark, sf01).collect() if r.user_id in about]
    check(segment_words.segment_profile_words(spark, sf01), slow_words(profiles))
