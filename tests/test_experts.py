"""Expert ranks against the solved linear system."""

import datetime

import numpy as np
import pytest

from sparkcluster.operators.ranking import rank_nodes
from sparkcluster.plans import experts

START = datetime.datetime(2026, 1, 1)


def solved(links):
    """The exact scores of links (source, target, weight)."""
    nodes = sorted({n for s, t, _ in links for n in (s, t)})
    weights = np.zeros((len(nodes), len(nodes)))
    for s, t, w in links:
        weights[nodes.index(t), nodes.index(s)] += w
    passed = weights.sum(axis=0)
    share = np.where(passed > 0, weights / np.where(passed > 0, passed, 1), 1 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * share, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize(
    "links",
    [
        [(1, 2, 1)],
        [(1, 2, 3), (2, 1, 1), (2, 3, 5)],
        [(i, 0, 1 + i % 3) for i in range(1, 30)] + [(0, 5, 2), (5, 6, 1), (6, 5, 4)],
    ],
)
def test_ranks(spark, links):
    got = {r.node: r.score for r in rank_nodes(spark.createDataFrame(links, "source long, target long, weight long")).collect()}
    want = solved(links)
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1)
    for node, score in want.items():
        assert got[node] == pytest.approx(score, rel=1e-6)


def test_no_links(spark):
    assert rank_nodes(spark.createDataFrame([], "source long, target long, weight long")).collect() == []


def test_who_answered_whom(spark):
    # made-up events: (action, user, type, post, hour)
    events = [
        (1, 10, "question", 1, 5),
        (2, 11, " Question ", 1, 4),  # earlier, so user 11 asked
        (3, 12, "answer", 1, 1),
        (4, 12, "ANSWER", 1, 9),  # a second answer to the same post
        (5, 11, "answer", 1, 9),  # to the own question
        (6, 12, "answer", 2, 1),  # nobody asked
        (7, 13, "question", 3, 1),
        (6, 14, "question", 3, 1),  # at the same time, with a smaller id
        (8, 12, "answer", 3, 2),
        (9, None, "answer", 3, 2),
        (10, 12, "answer", None, 2),
        (11, 15, "comment", 3, 2),
        (12, 11, "question", 4, 2),
        (13, 12, "answer", 4, 2),
    ]
    rows = [(a, u, t, p, START + datetime.timedelta(hours=h)) for a, u, t, p, h in events]
    actions = spark.createDataFrame(rows + rows[:4], "action_id long, user_id long, action_type string, post_id long, action_at timestamp")
    assert sorted(map(tuple, experts.answered_askers(actions).collect())) == [(11, 12, 2), (14, 12, 1)]


def test_experts(spark, sf001):
    links = [tuple(r) for r in experts.answered_askers(spark.read.parquet(f"{sf001}/user_actions.parquet")).collect()]
    got = {r.user_id: r for r in experts.rank_experts(spark, sf001).collect()}
    want = solved(links)
    assert got.keys() == want.keys()
    for user, row in got.items():
        assert row.score == pytest.approx(want[user], rel=1e-6)
        assert row.answered == sum(w for _, t, w in links if t == user)
