"""Exact search for the largest inner products, by ball trees.

Vectors are searched in shards. A shard's ball tree bounds the inner product of
a query with everything in a ball by ``q.c + |q| r``. Children are visited in
the order of that bound, and a ball is skipped once its bound falls below the
query's current k-th score. That score is kept from shard to shard of a task,
and starts from the k-th score over a few vectors that all tasks know.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcluster.llm.storage import stored
from sparkcluster.llm.vectors import valid_vectors
from sparkcluster.sources.tables import read_table

K = 10
SCALE = 1024
LEAF = 128
SHARD = 8192
QUERIES_AT_ONCE = 4096
"""Queries sent to the tasks together; more are searched block after block."""

PILOT = 4096
"""Vectors that give the first k-th scores: they only speed the search up."""

NO_SCORE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max
EXACT = 2.0**52


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact, and held within 64 bits."""
    largest = np.sqrt((a * a).sum(axis=1).max() * (b * b).sum(axis=1).max())
    if largest < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, NO_SCORE + 1, NO_ID).astype(np.int64)


class Best:
    """The k best (score, id) of each query so far, by score and then smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray):
        self.queries, self.own, self.k, self.least = queries, ids, k, least
        self.norms = np.sqrt((queries * queries).sum(axis=1))
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.full((len(queries), k), NO_ID)

    def kth(self, some: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[some, -1], self.least[some])

    def offer(self, some: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        scores = products(self.queries[some], vectors)
        own = self.own[some, None] == ids
        scores = np.concatenate([self.scores[some], np.where(own, NO_SCORE, scores)], axis=1)
        names = np.concatenate([self.ids[some], np.where(own, NO_ID, ids)], axis=1)
        order = np.lexsort((names, ~scores))[:, : self.k]
        self.scores[some] = np.take_along_axis(scores, order, axis=1)
        self.ids[some] = np.take_along_axis(names, order, axis=1)


class BallTree:
    """Nested balls over the rows of ``vectors``; leaves hold up to ``LEAF`` of them."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.centre = vectors.mean(axis=0)
        away = np.sqrt(((vectors - self.centre) ** 2).sum(axis=1))
        self.radius = float(away.max())
        self.children: list[BallTree] = []
        if len(vectors) > LEAF and self.radius:
            first = vectors[away.argmax()]
            second = vectors[((vectors - first) ** 2).sum(axis=1).argmax()]
            order = np.argsort(vectors @ (second - first), kind="stable")
            self.children = [BallTree(vectors[half], ids[half]) for half in np.array_split(order, 2)]

    def bound(self, best: Best, some: np.ndarray) -> np.ndarray:
        """The most an inner product with this ball can be, rounding included."""
        reach = best.norms[some] * self.radius
        middle = best.queries[some] @ self.centre
        return middle + reach + 1 + 1e-9 * (np.abs(middle) + reach + best.norms[some] * np.sqrt(self.centre @ self.centre))

    def search(self, best: Best, some: np.ndarray) -> None:
        """Improve ``best`` for the queries ``some`` by what is in this ball."""
        if not len(some):
            return
        if not self.children:
            for at in range(0, len(self.ids), SHARD):
                best.offer(some, self.vectors[at : at + SHARD], self.ids[at : at + SHARD])
            return
        left, right = self.children
        bounds = left.bound(best, some), right.bound(best, some)
        nearer = bounds[0] >= bounds[1]
        for first, second, own, a, b in ((left, right, nearer, *bounds), (right, left, ~nearer, *bounds[::-1])):
            for child, bound in ((first, a), (second, b)):
                child.search(best, some[own][bound[own] >= best.kth(some[own])])


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_block(vectors: DataFrame, queries: list, k: int, pilot: list) -> DataFrame:
    """(query, vec_id, score): the best of each task for a block of queries, by position in it."""
    asked, own = np.array([q.v for q in queries]), np.array([q.vec_id for q in queries])
    first = Best(asked, own, k, np.full(len(asked), NO_SCORE))
    BallTree(np.array([p.v for p in pilot]), np.array([p.vec_id for p in pilot])).search(first, np.arange(len(asked)))
    least = first.scores[:, -1]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(asked, own, k, least)
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                shard = batch.slice(at, SHARD)
                BallTree(as_matrix(shard.column(1)), shard.column(0).to_numpy()).search(best, np.arange(len(asked)))
        query, place = np.nonzero((best.ids != NO_ID) & (best.scores >= least[:, None]))
        columns = [pa.array(x.astype(np.int64)) for x in (query, best.ids[query, place], best.scores[query, place])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "vec_id", "score"])

    return vectors.select("vec_id", "v").mapInArrow(searched, "query long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query.

    Both tables have (vec_id, v) with whole-numbered components. Rows with the
    query's own id are left out; ties go to the smaller vec_id. Vectors meet
    queries of their own length only. Sums beyond 64 bits count as the largest
    or smallest such number.
    """
    found = None
    for size, n in sorted((r["size"], r["count"]) for r in queries.groupBy(F.size("v").alias("size")).count().collect()):
        alike = vectors.where(F.size("v") == size)
        pilot = alike.limit(PILOT).collect()
        blocks = -(-n // QUERIES_AT_ONCE)
        for block in range(blocks):
            own = queries.where((F.size("v") == size) & (F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)) == block)).collect()
            if not own or not pilot:
                continue
            names = queries.sparkSession.createDataFrame([(i, q.vec_id) for i, q in enumerate(own)], "query long, query_id long")
            order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
            best = search_block(alike, own, k, pilot).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            part = stored(best.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score"), "top_products")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return found


def embedding_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The exact best matches of every hundredth row of ``embeddings`` among all others.

    Components are turned into whole numbers first, so that scores are exact.
    """
    whole = F.transform("v", lambda x: F.floor(x * SCALE).cast("double"))
    vectors = stored(valid_vectors(read_table(spark, tables, "embeddings", "vec_id", "embedding")).select("vec_id", whole.alias("v")), "vectors")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
