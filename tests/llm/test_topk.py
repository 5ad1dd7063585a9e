import random

from sparkcluster.llm import topk
from sparkcluster.llm.vectors import valid_vectors


def held(score):
    return max(-(2**63) + 1, min(2**63 - 1, score))


def slow_top(vectors, queries, k):
    out = []
    for q, v in queries:
        scores = sorted((-held(sum(int(a) * int(b) for a, b in zip(v, w))), i) for i, w in vectors if i != q and len(w) == len(v))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "PILOT", 40)
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", 15)
    rng = random.Random(1)
    rows = [(i, [float(rng.randrange(-9, 9) + 30 * (i % 3)) for _ in range(5)]) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(900, 1300)] + [(2000 + i, [float(i), 1.0]) for i in range(4)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").repartition(3)
    queries = [r for r in rows if r[0] % 25 == 0]
    got = topk.top_products(table, spark.createDataFrame(queries, "vec_id long, v array<double>"), 10)
    assert sorted(tuple(r) for r in got.collect()) == slow_top(rows, queries, 10)


def test_large_numbers_and_few_rows(spark):
    rows = [(0, [2.0**40, 1.0]), (1, [2.0**20, 3.0]), (2, [-(2.0**70), 5.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    assert sorted(tuple(r) for r in topk.top_products(table, table, 10).collect()) == slow_top(rows, rows, 10)
    assert topk.top_products(table.limit(0), table.limit(0)).count() == 0


def test_invalid_vectors_take_no_part(spark):
    rows = [(1, [1.0, None]), (2, None), (3, [float("nan")]), (4, [float("inf")]), (5, []), (None, [1.0]), (6, [1.0]), (6, [1.0]), (6, [2.0])]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, v string")
    assert sorted(tuple(r) for r in valid_vectors(table).collect()) == [(6, [1.0]), (6, [2.0])]
