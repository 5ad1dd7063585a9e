"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A document's fingerprint holds, per bit, the majority over the hashes of its
word shingles. Two fingerprints are linked when they differ in few bits, and
linked documents form groups. The comparison is exact: distinct fingerprints
are laid out in tiles by the bit counts of their two halves, and a pair of
tiles is compared only where those counts differ by no more than the radius,
since each differing bit changes a count by one at most. Within large tiles the
bit counts of quarters tell in the same way what can be close.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.llm.components import connected_components, merge_labels
from sparkcluster.llm.storage import stored
from sparkcluster.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

TILE = 16384
"""Most fingerprints of a tile, nearly: larger groups of equal bit counts are dealt over several."""

HASHES_AT_ONCE = 1 << 18
COMPARISONS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        ones += np.unpackbits(hashes[at : at + HASHES_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def document_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of every row's whole text as a signed LONG.

    A null text counts as empty. Other columns are not read.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py() or b"", width) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fp long")


def comparable(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and in ``b`` whose fingerprints may be within ``radius``, by the bit counts of their quarters.

    Every such pair comes, in one order only where both are the ``same`` tile.
    """
    if len(a) * len(b) <= COMPARISONS_AT_ONCE:
        yield np.arange(len(a)), np.arange(len(b))
        return
    quarters = np.bitwise_count(np.concatenate([a, b]).view(np.uint16)).reshape(-1, 4)
    counts, kind = np.unique(quarters @ np.array([17**3, 17**2, 17, 1]), return_inverse=True)
    counts = np.stack(np.unravel_index(counts, (17,) * 4), axis=1)
    for k, own in enumerate(counts):
        near = np.abs(counts - own).sum(axis=1) <= radius
        if same:
            near[:k] = False
        yield np.flatnonzero(kind[: len(a)] == k), np.flatnonzero(near[kind[len(a) :]])


def links_within(a: np.ndarray, b: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles, or inside one (``b`` None).

    Every pair that can be close is compared; of a group of mutually close
    fingerprints only the links to its smallest member are returned, which keep
    it connected.
    """
    nodes = a if b is None else np.concatenate([a, b])
    label, first = np.arange(len(nodes)), 0 if b is None else len(a)
    for own, other in comparable(a, nodes[first:], radius, b is None):
        step = max(1, COMPARISONS_AT_ONCE // max(1, len(other)))
        for at in range(0, len(own), step):
            some = own[at : at + step]
            i, j = np.nonzero(np.bitwise_count(a[some, None] ^ nodes[first + other]) <= radius)
            merge_labels(label, some[i], first + other[j])
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def close_fingerprints(fingerprints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of one another.

    ``fingerprints`` has one row per distinct ``fp``.
    """
    half = (1 << 32) - 1
    cells = fingerprints.select(
        "fp",
        F.bit_count(F.col("fp").bitwiseAND(F.lit(half))).alias("low"),
        F.bit_count(F.shiftrightunsigned("fp", 32)).alias("high"),
    )
    # at most 33 x 33 pairs of bit counts exist, whatever the number of documents
    tiles_of = {(r.high, r.low): -(-r["count"] // TILE) for r in cells.groupBy("high", "low").count().collect()}
    if not tiles_of:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b"))
    counts = F.create_map(*(F.lit(x) for (h, lo), n in tiles_of.items() for x in (h * 33 + lo, n)))
    tiles = (
        cells.select("fp", (F.col("high") * 33 + F.col("low")).alias("cell"))
        .withColumn("part", F.pmod(F.xxhash64("fp"), counts[F.col("cell")]).cast("int"))
        .groupBy("cell", "part")
        .agg(F.collect_list("fp").alias("fps"))
    )

    near_cells = {
        (h, lo): [
            (h + x, lo + y)
            for x in range(-radius, radius + 1)
            for y in range(abs(x) - radius, radius - abs(x) + 1)
            if (h + x, lo + y) in tiles_of
        ]
        for h, lo in tiles_of
    }

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each tile once for every tile pair it is compared in, itself included."""
        for batch in batches:
            for cell, part, fps in zip(*(batch.column(c) for c in range(3)), strict=True):
                own = (cell.as_py(), part.as_py())
                others = [(h * 33 + lo, p) for h, lo in near_cells[divmod(own[0], 33)] for p in range(tiles_of[h, lo])]
                names = ["-".join(f"{c}.{p}" for c, p in sorted((own, x))) for x in others]
                packed = fps.values.to_numpy(zero_copy_only=False).astype("<i8").tobytes()
                for at in range(0, len(names), 64):
                    some = names[at : at + 64]
                    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([packed] * len(some), pa.binary())], ["pair", "tile"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.column(0):
                a, *b = (np.frombuffer(x.as_py(), "<i8").view(np.uint64) for x in tile.values)
                left, right = links_within(a, b[0] if b else None, radius)
                yield pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64))], ["a", "b"])

    return (
        tiles.mapInArrow(pairs, "pair string, tile binary")
        .groupBy("pair")
        .agg(F.collect_list("tile").alias("tiles"))
        .select("tiles")
        .mapInArrow(compared, "a long, b long")
    )


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``radius`` differing bits, the row's own included. Rows with equal
    fingerprints are one node, so copies cost nothing beyond their own row.
    Texts without words share fingerprint zero and so one group. A repeated
    row is returned as often as it occurs; a null doc_id is never a
    component's name unless no row of the component has one.
    """
    marks = stored(document_fingerprints(docs, width), "fingerprints")
    nodes = stored(marks.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = connected_components(close_fingerprints(nodes.select("fp"), radius))
    placed = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = placed.join(names, "root").select("fp", "component_id")
    return marks.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near copies: each group keeps its row with the smallest doc_id.

    Of rows that repeat that doc_id one stays. Rows without a doc_id are kept.
    """
    groups = near_duplicates(docs, width, radius)
    kept = stored(groups.where("doc_id = component_id").groupBy("doc_id").count(), "kept_documents")
    once = docs.join(kept.where("count = 1"), "doc_id", "left_semi")
    again = docs.join(kept.where("count > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(again).unionByName(docs.where("doc_id is null")).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicates(read_table(spark, tables, "documents", "doc_id", "text"))
