"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words and cut into
equal blocks. A schedule of slots says which source gives the next block: the
golden-ratio sequence, mapped through the cumulative weights, visits every
source in proportion at any point of the mix. A source's n-th slot takes its
n-th block, starting over when the blocks run out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcluster.llm.storage import stored
from sparkcluster.sources.tables import read_table

BLOCK_WORDS = 2048
TOTAL_SHARE = 1.5
"""Words of the mix, as a share of all words."""

MOST_REPEATS = 2
"""Most words taken from a source, as a multiple of its own."""

WEIGHTS = (5, 2, 1)
GOLDEN = (math.sqrt(5) - 1) / 2
BUCKETS = 1024
"""Parts a source's stream is numbered in, so that no source is sorted in one task."""

SLOTS_AT_ONCE = 1 << 16


def word_count(text: Column) -> Column:
    """Number of stretches without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def row_key() -> Column:
    """A hash of a document row; equal rows share it."""
    return F.xxhash64("doc_id", "source", "text")


def targets(sizes: list[int], weights: list[float], share: float = TOTAL_SHARE, most: float = MOST_REPEATS) -> list[float]:
    """Words wanted of each source: by weight, but at most ``most`` times its size.

    What a source cannot give is shared by weight among those below their bound.
    """
    wanted = [0.0] * len(sizes)
    free = [i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0]
    left = min(share * sum(sizes), sum(most * sizes[i] for i in free))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit >= most * sizes[i]]
        for i in full or free:
            wanted[i] = float(most * sizes[i]) if full else weights[i] * unit
            left -= wanted[i]
        free = [i for i in free if i not in full] if full else []
    return wanted


def numbered(rows: DataFrame, group: str, order: list[str], size: str, name: str) -> DataFrame:
    """Running sum of ``size`` before each row of a group, in the order of ``bucket`` and ``order``.

    Sums of the buckets are added up first, so that a large group is spread
    over as many tasks as it has buckets.
    """
    sums = rows.groupBy(group, "bucket").agg(F.sum(size).alias("own"))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "bucket", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(group, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum(size).over(within), F.lit(0)))
    return placed.join(starts, [group, "bucket"]).withColumn(name, F.col("start") + F.col("inside")).drop("start", "inside", "bucket")


def block_start(n: Column, size: Column, blocks: Column) -> Column:
    """Where block ``n`` begins in a stream of ``size`` words: the first ones have a word more.

    No product exceeds ``size``, so the longest streams stay within a long.
    """
    return n * F.call_function("div", size, blocks) + F.least(n, size % blocks)


def block_of(at: Column, size: Column, blocks: Column) -> Column:
    """The block that holds word ``at``."""
    short, longer = F.greatest(F.call_function("div", size, blocks), F.lit(1)), size % blocks
    past = at - longer * (short + 1)
    return F.when(past < 0, F.call_function("div", at, short + 1)).otherwise(longer + F.call_function("div", past, short))


def schedule(spark: SparkSession, slots: list[int]) -> DataFrame:
    """(slot, number, rank): which source fills each slot, and for which time.

    ``slots`` holds the number of slots of each source. Slot i goes to the
    source whose share of [0, 1) holds the fraction of i times the golden
    ratio. The sequence misses each number by a few at most: surplus slots
    fall out, missing ones stand at the end.
    """
    total = sum(slots)
    bounds, at = [], 0
    for n in slots:
        at += n
        bounds.append(at / max(1, total))
    point = (F.col("slot") + 1) * F.lit(GOLDEN)
    # slots are small integers times an irrational: the fraction keeps over 20 exact bits up to 2**32 slots
    drawn = spark.range(total).withColumnRenamed("id", "slot").withColumn("point", point - F.floor(point))
    drawn = drawn.select(
        "slot",
        F.size(F.filter(F.lit(bounds), lambda b: b <= F.col("point"))).alias("number"),
        F.floor(F.col("slot") / SLOTS_AT_ONCE).alias("bucket"),
        F.lit(1).alias("one"),
    ).where(F.col("number") < len(slots))
    ranked = numbered(drawn, "number", ["slot"], "one", "rank").select("slot", "number", "rank")
    quota = F.lit(slots)
    given = {r.number: r["count"] for r in drawn.groupBy("number").count().collect()}
    late = [(i, given.get(i, 0), n) for i, n in enumerate(slots) if given.get(i, 0) < n]
    ranked = ranked.where(F.col("rank") < F.get(quota, F.col("number")))
    if not late:
        return ranked
    rest = spark.createDataFrame(late, "number int, first long, beyond long")
    return ranked.unionByName(rest.select(F.lit(total).cast("long").alias("slot"), "number", F.explode(F.sequence("first", F.col("beyond") - 1)).alias("rank")))


def mix(docs: DataFrame, block: int = BLOCK_WORDS, share: float = TOTAL_SHARE, weights: tuple[float, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """The pieces of a mix, and the size and target of each document.

    Weights go to the sources in code point order, null last, and repeat.
    Returns ``pieces`` (slot, pass, key, row, doc_id, size, first, last): words ``first`` up to
    but not including ``last`` of a document, counted from 0, in the order of
    the mix; and ``sizes`` (row, doc_id, size, source_size, target). ``row``
    tells repeated rows apart: they are documents of their own. Documents
    without words have no pieces. The shuffle is a hash of each row, so a
    second run gives the same mix.
    """
    spark = docs.sparkSession
    # copies of a row are numbered: their order does not matter, for they are equal
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        row_key().alias("key"),
    )
    copies = rows.groupBy("doc_id", "source", "size", "key").count()
    rows = stored(copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "count"))).drop("count"), "mix")
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["size"] for r in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share)
    blocks = [max(1, round(s / block)) for s in sizes]
    slots = [math.ceil(w * b / s) if s else 0 for w, b, s in zip(wanted, blocks, sizes, strict=True)]
    plan = spark.createDataFrame(
        [(i, r.source, s, w, b) for i, (r, s, w, b) in enumerate(zip(found, sizes, wanted, blocks, strict=True))],
        "number int, source string, source_size long, target double, blocks long",
    )
    known = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).drop("source").withColumn("row", F.xxhash64("key", "copy", "doc_id"))
    placed = numbered(known.withColumn("bucket", F.pmod("key", F.lit(BUCKETS))), "number", ["row"], "size", "at")

    stream = F.col("source_size"), F.col("blocks")
    first, last = block_of(F.col("at"), *stream), block_of(F.col("at") + F.col("size") - 1, *stream)
    parts = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    turns = schedule(spark, slots).join(F.broadcast(plan.select("number", "blocks", "target")), "number")
    turns = turns.select("slot", "number", (F.col("rank") % F.col("blocks")).alias("block"), F.floor(F.col("rank") / F.col("blocks")).alias("pass"), F.col("target").alias("wanted"))
    # the last slot of a source ends where its target is reached
    ends = F.least(block_start(F.col("block") + 1, *stream), F.round(F.col("wanted")).cast("long") - F.col("pass") * F.col("source_size"))
    pieces = (
        parts.join(turns, ["number", "block"])
        .select("slot", "pass", "key", "row", "doc_id", "size", F.greatest(block_start(F.col("block"), *stream) - F.col("at"), F.lit(0)).alias("first"), F.least(ends - F.col("at"), "size").alias("last"))
        .where("first < last")
    )
    return pieces, placed.select("row", "doc_id", "size", "source_size", "target")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row once for every time it is taken.

    Only the last document that a source gives is cut, to the words its target
    still lacks. ``n_chars`` follows the text. Rows without words are not in
    the mix. The order of the mix is that of ``slot`` in :func:`mix`; rows
    come back unordered.
    """
    pieces, _ = mix(docs)
    # within one pass over a source its blocks follow one another, so each row gives one stretch
    turns = pieces.groupBy("key", "row", "pass").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("size").alias("size"))
    keyed = docs.withColumn("mix_key", row_key())
    again = stored(keyed.groupBy("mix_key").count().where("count > 1").select("mix_key"), "mix")
    once = keyed.join(again, "mix_key", "left_anti").unionByName(keyed.join(again, "mix_key", "left_semi").dropDuplicates(["mix_key"]))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.array_join(F.slice(words, (F.col("mix_first") + 1).cast("int"), (F.col("mix_last") - F.col("mix_first")).cast("int")), " ")
    whole = (F.col("mix_first") == 0) & (F.col("mix_last") == F.col("mix_size"))
    turns = turns.select(F.col("key").alias("mix_key"), *(F.col(c).alias(f"mix_{c}") for c in ("first", "last", "size")))
    taken = once.join(turns, "mix_key").withColumn("text", F.when(whole, F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return taken.select(docs.columns)


def mix_shares(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of all ``documents`` by source weight takes of each one."""
    pieces, sizes = mix(read_table(spark, tables, "documents", "doc_id", "source", "text"))
    taken = pieces.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return sizes.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
