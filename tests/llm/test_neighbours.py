import numpy as np
from pyspark.sql import functions as F

from sparkcluster.llm import neighbours


def slow_nearest(rows, k):
    vectors = np.array([v for _, v in rows])
    out = {}
    for (q, _), scores in zip(rows, vectors @ vectors.T):
        out[q] = sorted((-round(s, 9), i) for s, (i, _) in zip(scores, rows) if i != q)[:k]
    return out


def found(spark, rows, k):
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, v array<double>"), F.lit(True), k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-round(r.score, 9), r.vec_id))
    return got


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 100)
    rng = np.random.default_rng(1)
    middle = rng.normal(size=(8, 12))
    rows = [(i, (middle[i % 8] + 0.5 * rng.normal(size=12)).tolist()) for i in range(900)]
    want, got = slow_nearest(rows, 10), found(spark, rows, 10)
    assert all(len(got[q]) == 10 for q in want)
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9


def test_copies_and_few_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(30)] + [(50, [3.0, 0.5])]
    assert found(spark, rows, 5) == slow_nearest(rows, 5)
    assert found(spark, rows[-2:], 5) == slow_nearest(rows[-2:], 5)
    assert found(spark, rows[:0], 5) == {}


def test_search_widens_until_it_finds_enough(spark, monkeypatch):
    # a beam of fewer nodes than are asked for can't hold all of them
    monkeypatch.setattr(neighbours, "BEAM", 8)
    rows = list(enumerate(np.random.default_rng(3).normal(size=(600, 24)).tolist()))
    want, got = slow_nearest(rows, 10), found(spark, rows, 10)
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.88


def test_one_very_large_vector_hides_no_others(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 100)
    vectors = np.random.default_rng(4).normal(size=(600, 6))
    vectors[7] *= 1e6
    nodes = spark.createDataFrame(list(enumerate(vectors.tolist())), "node long, v array<double>").cache()
    points = neighbours.coded(nodes).cache()
    starts = points.select(F.col("node").alias("query"), "code", "node")
    # the search alone, without trying all nodes where it fails
    found = neighbours.walk(neighbours.surroundings(points, neighbours.neighbour_graph(points)), starts, 32)
    assert neighbours.recall(found, neighbours.compared(nodes, starts.select("query"), 10)) >= 0.9


def test_a_step_visits_few_new_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 50)
    rng = np.random.default_rng(6)
    middle = rng.normal(size=(30, 16))
    vectors = [(i, (middle[i % 30] + 0.3 * rng.normal(size=16)).tolist()) for i in range(1500)]
    nodes = spark.createDataFrame(vectors, "node long, v array<double>").cache()
    points = neighbours.coded(nodes).cache()
    graph = neighbours.neighbour_graph(points)
    ahead = neighbours.unvisited(graph, graph.join(points, graph["query"] == points["node"]).select("query", "code", "nodes", "sims", "homes", "seen"), 3, 8).collect()
    assert len(ahead) == 1500
    assert all(len(r.cells) <= 3 and not set(r.cells) & set(r.seen) for r in ahead)
    # 16 of the 30 cells at most
    starts = points.where("node % 10 = 0").select(F.col("node").alias("query"), "code", "node")
    found = neighbours.walk(neighbours.surroundings(points, graph), starts, 32)
    assert neighbours.recall(found, neighbours.compared(nodes, starts.select("query"), 10)) >= 0.9
