"""Approximate nearest neighbours: a graph by NN-descent, searched greedily.

Neighbours of a vector's neighbours are likely its own. Vectors lie in cells of
similar ones. Starting from the best matches within a few cells, each round
compares every vector with the cells that hold most neighbours of its neighbours,
and keeps what is better than before. A query walks the graph in the same way from
a given node. Whole cells meet, not single vectors: comparing thousands by a matrix
product costs less than moving one. The graph works on vectors rounded to a byte
per component; results are scored on the original ones.

How well this finds depends on the vectors and on how many there are. A sample
of the queries is therefore also compared with every vector, and the graph is
searched more widely until enough of the sample's true neighbours are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcluster.llm.storage import stored
from sparkcluster.llm.topk import as_matrix
from sparkcluster.llm.vectors import valid_vectors
from sparkcluster.sources.tables import read_table

K = 20
DEGREE = 32
"""Neighbours a node keeps."""

CELL = 2048
"""Vectors in a cell, about; cells of over twice as many are dealt into several."""

VISITORS = 4096
"""Vectors that meet a cell at once, about."""

WIDTH = 4
"""Cells that a vector visits in a round, and a query in its first step."""

PIVOTS = 2048
"""Most centres that cells are formed around."""

SAMPLE = 16
"""Vectors sampled for each centre to place it."""

LEAST_GAIN = 0.02
"""Rounds end once the summed similarity of the graph grows by less than this share."""

EXPANDED = 8
"""Best neighbours of a vector whose own neighbours say where it goes next; a query asks those of four times as many."""

BEAM = 32
"""Best nodes a query keeps while it searches, at first. It visits half as many cells."""

RECALL = 0.9
"""Share of the true neighbours to find."""

TRIED = 512
"""Queries, sampled by a hash, whose true neighbours are looked up to measure this."""

COMPARED = 4096
"""Queries compared with every vector at once."""

STATE = "query long, code binary, nodes array<long>, sims array<float>, homes array<int>, seen array<int>"
"""A node or query, the best nodes it knows, best first, their similarities and cells, and the cells it has visited."""


def codes_of(column: pa.Array) -> np.ndarray:
    """Coded vectors as the rows of a matrix: a byte per component times the vector's own scale."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return rows[:, :-4].view(np.int8) * rows[:, -4:].copy().view(np.float32)


def directions(codes: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1: which products with a vector are largest does not depend on its length."""
    codes = codes / np.maximum(np.abs(codes).max(axis=1, keepdims=True), np.finfo(np.float32).tiny)
    return codes / np.maximum(np.sqrt((codes * codes).sum(axis=1, keepdims=True)), np.finfo(np.float32).tiny)


def coded(vectors: DataFrame) -> DataFrame:
    """(node, code): vectors with one byte per component, and four for the scale of each vector.

    Scales are relative to the largest component of all, so that they fit.
    """
    largest = vectors.select(F.max(F.array_max(F.transform("v", F.abs)))).first()[0] or 1.0

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for v in map(np.asarray, batch.column(1).to_pylist()):
                own = np.abs(v).max() or 1.0
                codes.append(np.rint(v / own * 127).astype(np.int8).tobytes() + np.float32(own / largest / 127).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["node", "code"])

    return vectors.select("node", "v").mapInArrow(rounded, "node long, code binary")


def centres(sample: np.ndarray, n: int, steps: int = 10) -> np.ndarray:
    """``n`` points in the middle of groups of the sampled vectors."""
    around = sample[:n].copy()
    for _ in range(steps):
        nearest = ((around * around).sum(axis=1) / 2 - sample @ around.T).argmin(axis=1)
        for i in np.unique(nearest):
            around[i] = sample[nearest == i].mean(axis=0)
    return around


class Surroundings(NamedTuple):
    """What a search needs of a graph."""

    members: DataFrame
    """(cell, nodes, codes): the vectors of each cell."""
    graph: DataFrame
    """(query, homes): the cells of each node's neighbours."""


def in_cells(points: DataFrame) -> DataFrame:
    """(query, code, cells): ``points`` (node, code) dealt into cells around sampled vectors.

    ``cells`` are those a node visits first: its own, that of the next centre, and any other.
    """
    n = points.count()
    pivots = min(PIVOTS, -(-n // CELL))
    sample = points.orderBy(F.xxhash64("node"), "node").limit(SAMPLE * pivots).collect()
    around = centres(directions(codes_of(pa.array([bytes(p.code) for p in sample], pa.binary()))), pivots)
    offset = (around * around).sum(axis=1) / 2

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                near = np.argsort(offset - directions(codes_of(part.column(1))) @ around.T, axis=1)[:, :2]
                columns = [*part.columns, *(pa.array(near[:, i].astype(np.int32)) for i in (0, -1))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "code", "own", "next"])

    near = stored(points.mapInArrow(placed, "node long, code binary, own int, next int"), "cells")
    # one count for each pivot at most
    sizes = {r.own: r["count"] for r in near.groupBy("own").count().collect()}
    parts = np.array([-(-sizes.get(i, 0) // (2 * CELL)) for i in range(pivots)])
    firsts, number = np.cumsum(parts) - parts, int(parts.sum())
    # a centre without vectors stands for whichever cell comes next
    dealt = F.array(*(F.struct(F.lit(int(min(f, number - 1))).alias("first"), F.lit(int(max(p, 1))).alias("parts")) for f, p in zip(firsts, parts)))

    def cell(pivot: str) -> Column:
        place = dealt[F.col(pivot)]
        return (place["first"] + F.pmod(F.xxhash64("node"), place["parts"])).cast("int")

    anywhere = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(number)).cast("int")
    return stored(near.select(F.col("node").alias("query"), "code", F.array_distinct(F.array(cell("own"), cell("next"), anywhere)).alias("cells")), "cells")


def members(placed: DataFrame) -> DataFrame:
    """(cell, nodes, codes): a row for each cell of ``placed`` (node, code, cell)."""
    each = placed.groupBy("cell").agg(F.collect_list(F.struct("node", "code")).alias("m"))
    return stored(each.select("cell", F.col("m.node").alias("nodes"), F.col("m.code").alias("codes")), "cells")


def visited(cells: DataFrame, state: DataFrame, most: int) -> DataFrame:
    """``state`` after each row visited its ``cells``: compared with all vectors there, it keeps the ``most`` best it knows.

    The similarity of a node is its product with the direction of the query.
    """
    full = F.size("nodes") >= most
    least = F.when(full, F.element_at("sims", -1)).otherwise(float("-inf")).cast("float").alias("least")
    visits = state.select("query", "code", least, F.explode("cells").alias("cell"))
    crowds = visits.groupBy("cell").agg(F.ceil(F.count("*") / VISITORS).alias("parts"))
    dealt = visits.join(F.broadcast(crowds), "cell").withColumn("part", F.pmod(F.xxhash64("query"), F.col("parts")))
    groups = dealt.groupBy("cell", "part").agg(F.collect_list(F.struct("query", "code", "least")).alias("visitors"))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            cell, visitors = row.column(0)[0].as_py(), row.column(1).flatten()
            nodes, codes = row.column(2).flatten().to_numpy(), codes_of(row.column(3).flatten())
            names, limits, asked = (visitors.field(c) for c in ("query", "least", "code"))
            some = min(most, len(nodes))
            for at in range(0, len(visitors), 1024):
                sims = directions(codes_of(asked.slice(at, 1024))) @ codes.T
                better = sims > limits.slice(at, 1024).to_numpy()[:, None]
                if better.sum(axis=1).max() > 2 * some:
                    last = np.partition(sims, len(nodes) - some, axis=1)[:, len(nodes) - some]
                    better &= sims >= last[:, None]
                ends = pa.array(np.cumsum([0, *better.sum(axis=1)]), pa.int32())
                found = [np.broadcast_to(nodes, sims.shape)[better], sims[better].astype(np.float32)]
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in found]
                homes = pa.array(np.full(len(sims), cell, np.int32))
                yield pa.RecordBatch.from_arrays([names.slice(at, 1024), *lists, homes], ["query", "nodes", "sims", "home"])

    # few rows with much work each: small tables would else leave them to one task
    met_in = groups.join(cells, "cell").select("cell", "visitors", "nodes", "codes").repartition(4 * cells.sparkSession.sparkContext.defaultParallelism)
    found = met_in.mapInArrow(met, "query long, nodes array<long>, sims array<float>, home int")
    found = found.where(F.size("nodes") > 0).groupBy("query").agg(F.collect_list(F.struct("nodes", "sims", "home")).alias("found"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for nodes, sims, homes, new in zip(*(batch.column(c) for c in ("nodes", "sims", "homes", "found")), strict=True):
                parts = [[x.values.to_numpy()] for x in (nodes, sims, homes)]
                if new.is_valid:
                    each = new.values
                    lists = each.field("nodes")
                    parts[0].append(lists.flatten().to_numpy())
                    parts[1].append(each.field("sims").flatten().to_numpy())
                    parts[2].append(np.repeat(each.field("home").to_numpy(), np.diff(lists.offsets.to_numpy())))
                columns = [np.concatenate(p) for p in parts]
                order = np.lexsort((columns[0], -columns[1]))[:most]
                kept.append([c[order] for c in columns])
            ends = pa.array(np.cumsum([0, *(len(k[0]) for k in kept)]), pa.int32())
            empty = [np.zeros(0, t) for t in (np.int64, np.float32, np.int32)]
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([none, *x]))) for none, x in zip(empty, zip(*kept) if kept else [()] * 3)]
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("code"), *lists, batch.column("seen")], ["query", "code", "nodes", "sims", "homes", "seen"])

    seen = F.concat("seen", "cells").alias("seen")
    known = state.select("query", "code", "nodes", "sims", "homes", seen).join(found, "query", "left")
    return stored(known.mapInArrow(merged, STATE), "neighbour_graph")


def unvisited(graph: DataFrame, state: DataFrame, width: int, expanded: int) -> DataFrame:
    """``state`` with the ``cells`` to visit next: up to ``width`` that hold most neighbours of its best nodes."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for named, seen in zip(batch.column("named"), batch.column("seen"), strict=True):
                names, votes = np.unique(named.values.flatten().to_numpy() if named.is_valid else np.zeros(0, np.int32), return_counts=True)
                new = ~np.isin(names, seen.values.to_numpy())
                cells.append(names[new][np.argsort(-votes[new], kind="stable")[:width]].tolist())
            own = batch.schema.get_field_index("named")
            yield batch.set_column(own, "cells", pa.array(cells, pa.list_(pa.int32())))

    best = state.select("query", F.explode(F.slice("nodes", 1, expanded)).alias("node"))
    around = graph.select(F.col("query").alias("node"), "homes")
    named = best.join(around, "node").groupBy("query").agg(F.collect_list("homes").alias("named"))
    return stored(state.join(named, "query", "left").mapInArrow(chosen, STATE + ", cells array<int>"), "next_cells")


def unknown(queries: DataFrame) -> DataFrame:
    """The state of ``queries`` (query, code, cells) that know no node yet."""
    lists = {"nodes": "array<long>", "sims": "array<float>", "homes": "array<int>", "seen": "array<int>"}
    return queries.select("query", "code", *(F.array().cast(t).alias(c) for c, t in lists.items()), "cells")


def similarity(graph: DataFrame) -> float:
    """The summed similarity of all links."""
    return graph.agg(F.sum(F.aggregate("sims", F.lit(0.0), lambda s, x: s + x))).first()[0]


def neighbour_graph(points: DataFrame) -> DataFrame:
    """Up to ``DEGREE`` of the most similar nodes for each of ``points`` (node, code), itself among them.

    Columns are those of ``STATE`` without the code. The first cell that a node has seen is its own.
    """
    placed = in_cells(points)
    cells = members(placed.select(F.col("query").alias("node"), "code", F.col("cells")[0].alias("cell")))
    graph = visited(cells, unknown(placed), DEGREE)
    total = similarity(graph)
    while True:
        graph = visited(cells, unvisited(graph, graph, WIDTH, EXPANDED), DEGREE)
        before, total = total, similarity(graph)
        if total - before <= LEAST_GAIN * abs(before):
            return graph.drop("code")


def surroundings(points: DataFrame, graph: DataFrame) -> Surroundings:
    """The cells of ``points`` with their codes, and those that each node's neighbours are in."""
    own = graph.select(F.col("query").alias("node"), F.col("seen")[0].alias("cell"))
    return Surroundings(members(points.join(own, "node")), graph.select("query", "homes"))


def walk(out: Surroundings, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """(query, node): the ``beam`` best nodes that a greedy search from each query's entry finds.

    ``queries`` has (query, code, node), the last being where it starts. Each
    step visits twice as many cells as the one before, half of ``beam`` in all.
    """
    entries = queries.join(out.graph.withColumnRenamed("query", "node"), "node")
    first = entries.select("query", "code", F.slice(F.array_distinct("homes"), 1, WIDTH).alias("cells"))
    state = visited(out.members, unknown(first), beam)
    left, width = beam // 2 - WIDTH, 2 * WIDTH
    while left > 0:
        ahead = unvisited(out.graph, state, min(width, left), 4 * EXPANDED)
        if ahead.where(F.size("cells") > 0).isEmpty():
            break
        state = visited(out.members, ahead, beam)
        left, width = left - width, 2 * width
    return state.select("query", F.explode("nodes").alias("node"))


def compared(nodes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query, node): the ``k`` largest inner products of each query with other nodes, by trying all.

    ``nodes`` has (node, v), ``queries`` (query), which names a node.
    """
    found = None
    blocks = -(-queries.count() // COMPARED)
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        rows = own.join(nodes, F.col("query") == F.col("node")).select("query", "v").collect()
        if rows:
            part = stored(compared_block(nodes, np.array([r.query for r in rows]), np.array([r.v for r in rows]), k), "compared")
            found = part if found is None else found.union(part)
    return found


def compared_block(nodes: DataFrame, names: np.ndarray, asked: np.ndarray, k: int) -> DataFrame:
    """``compared`` for as many queries as are sent to the tasks together."""

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, best = np.full((len(names), k), -np.inf), np.zeros((len(names), k), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids = part.column(0).to_numpy()
                new = asked @ as_matrix(part.column(1)).T
                new[names[:, None] == ids] = -np.inf
                scores, best = np.hstack([scores, new]), np.hstack([best, np.broadcast_to(ids, new.shape)])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                scores, best = np.take_along_axis(scores, top, axis=1), np.take_along_axis(best, top, axis=1)
        query, place = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[query], best[query, place], scores[query, place])], ["query", "node", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    each = nodes.select("node", "v").mapInArrow(tried, "query long, node long, score double")
    return each.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "node")


def recall(found: DataFrame, true: DataFrame) -> float:
    """The share of the ``true`` (query, node) that was found; 1 where there are none."""
    hits = true.join(found.withColumn("hit", F.lit(1)), ["query", "node"], "left")
    return hits.agg(F.count("hit") / F.count("*")).first()[0] if not true.isEmpty() else 1.0


def candidates(nodes: DataFrame, points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query, node): nodes that hold at least ``RECALL`` of the ``k`` nearest others, as measured on a sample.

    Until they do, the graph is searched with twice the beam; once that would
    visit as many cells as there are, all nodes are tried.
    """
    tried = stored(queries.orderBy(F.xxhash64("query"), "query").limit(TRIED), "tried_queries")
    true = compared(nodes, tried.select("query"), k)
    out, beam, n = surroundings(points, neighbour_graph(points)), BEAM, points.count()
    while recall(walk(out, tried, beam), true) < RECALL:
        if beam // 2 * CELL >= n:
            # a vector is its own match too, which counts where its ids are several
            return compared(nodes, queries.select("query"), k).union(queries.select("query", "node"))
        beam *= 2
    return walk(out, queries, beam)


def nearest(vectors: DataFrame, asked: Column, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): most of the ``k`` largest inner products of the rows that ``asked`` selects.

    ``vectors`` has (vec_id, v), all of one length. Equal vectors are one node
    of the graph. Scores are exact; ties go to the smaller vec_id, and a row
    with the query's own id is left out.
    """
    order = Window.partitionBy("v").orderBy("vec_id")
    # of equal vectors only the smallest ids can be among the k nearest of any query
    members = vectors.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    nodes = stored(members.groupBy("v").agg(F.min("vec_id").alias("node"), F.array_sort(F.collect_list("vec_id")).alias("ids")), "vector_nodes")
    if nodes.isEmpty():
        return nodes.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # ids may repeat with other vectors: nodes get names of their own
    nodes = stored(nodes.select(F.xxhash64("v").alias("node"), "v", "ids"), "vector_nodes")
    points = stored(coded(nodes), "vector_codes")
    queries = stored(vectors.where(asked).select("vec_id", F.xxhash64("v").alias("query")), "queries")
    starts = points.join(queries.select("query").distinct(), F.col("node") == F.col("query")).select("query", "code", "node")
    found = candidates(nodes, points, starts, k)
    own = nodes.select(F.col("node").alias("query"), F.col("v").alias("q"))
    product = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = found.join(own, "query").join(nodes, "node").select("query", "ids", product.alias("score"))
    # the k + 1 best ids of each distinct query, then its rows: one of them may be the row itself
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = scored.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = listed.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    answered = queries.select(F.col("vec_id").alias("query_id"), "query").join(lists, "query")
    return answered.select("query_id", F.posexplode(others).alias("rank", "x")).select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest neighbours of every twentieth row of ``embeddings`` among all others."""
    vectors = valid_vectors(read_table(spark, tables, "embeddings", "vec_id", "embedding"))
    vectors = stored(vectors.where(F.exists("v", lambda x: x != 0)), "vectors")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
