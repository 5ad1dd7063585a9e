"""Sampled, reproducible SentencePiece segmentations, and their exact decoding.

Training on varied segmentations of a text makes a model robust. Each stretch
of characters between spaces spans a lattice of vocabulary pieces. Forward
filtering gives every position the total weight of the ways to reach it;
backward sampling then draws one path from the end, so that a segmentation
comes up in proportion to the product of its pieces' probabilities. Random
numbers are hashes of the row's key and the place in its text: a rerun, or a
lost task done again, gives the same pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"

UNIT = re.compile(r" {0,15}[^ ]{1,48}| {1,16}")
"""What a lattice spans: a word with the spaces before it. A longer run of characters is cut."""

UNITS_AT_ONCE = 1 << 18
LATTICES_AT_ONCE = 1 << 12
LONGEST = 16
"""Characters of the longest piece that takes part."""

BYTE_SCORE = -18.0
"""Log-probability of writing a character as bytes, if no piece spells it."""

PER_CHARACTER = 8.0

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to evenly spread ones."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PieceSampler:
    """Segments texts into the pieces of a SentencePiece model, given as bytes.

    ``smoothing`` multiplies the log-probabilities: towards 0 all
    segmentations become equally likely; 1 keeps the model's probabilities.
    """

    def __init__(self, model: bytes, smoothing: float = 1.0):
        if not 0 < smoothing <= 1:
            raise ValueError("smoothing must be above 0 and at most 1")
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(n)]
        scores = np.array([processor.get_score(i) for i in range(n)])
        self.byte_ids = np.zeros(256, np.int32)
        self.written = [b""] * n
        usable = []
        for i, name in enumerate(names):
            if processor.is_byte(i):
                self.byte_ids[int(name[1:-1], 16)] = i
                self.written[i] = bytes([int(name[1:-1], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.written[i] = name.replace(SPACE, " ").encode()
                if len(name) <= LONGEST:
                    usable.append(i)
        if not self.byte_ids.any():
            raise ValueError("the model has no byte pieces, without which some texts can't be restored")
        own = scores[usable]
        if own.min() < -1000:
            # a merge model scores a piece by minus its rank; frequency falls about as 1 / rank
            own = -np.log(2 + np.maximum(-own, 0)) - np.log(np.log(len(usable)))
        # a factor per character, equal for all ways to a place, keeps their products within range
        size = np.array([len(names[i]) for i in usable])
        self.weights = np.append(np.zeros(n), np.exp(smoothing * (BYTE_SCORE + PER_CHARACTER)))
        self.weights[usable] = np.exp(smoothing * (np.maximum(own, BYTE_SCORE) + PER_CHARACTER * size))
        keys = np.array([self._hash(names[i].replace(SPACE, " ")) for i in usable], np.uint64)
        # two tables by different bits of the hash: the second has what shares a slot of the first
        self.keys = np.zeros(n + 1, np.uint64)
        self.keys[usable] = keys
        self.slots = np.full((2, 1 << SLOT_BITS), n, np.int32)
        for i, key in zip(usable, keys.tolist(), strict=True):
            high, low = key >> (64 - SLOT_BITS), key & ((1 << SLOT_BITS) - 1)
            self.slots[(0, high) if self.slots[0, high] == n else (1, low)] = i
        self.known = self.slots[0] < n

    @staticmethod
    def _hash(name: str) -> int:
        h = 0
        for c in name:
            h = (h * int(BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return h * int(BASE) & 0xFFFFFFFFFFFFFFFF

    def _lattice(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cumulative probability by unit, end and piece length; piece id by end, length and unit.

        ``chars`` has a unit a row, padded. Id ``len(written)`` stands for a
        character written as bytes.
        """
        n, width = chars.shape
        most = min(LONGEST, width)
        piece = np.full((width + 1, most, n), len(self.written), np.int32)
        weight = np.zeros((width + 1, most, n))
        weight[1:, 0] = self.weights[-1]
        codes = np.ascontiguousarray(chars.T).astype(np.uint64) + np.uint64(1)
        for start in range(width):
            h = np.zeros(n, np.uint64)
            for length in range(1, min(most, width - start) + 1):
                h = h * BASE + codes[start + length - 1]
                key = h * BASE
                slot = key >> np.uint64(64 - SLOT_BITS)
                maybe = np.flatnonzero(self.known[slot])
                ids, key = self.slots[0, slot[maybe]], key[maybe]
                other = np.flatnonzero(self.keys[ids] != key)
                ids[other] = self.slots[1, key[other] & np.uint64((1 << SLOT_BITS) - 1)]
                sure = self.keys[ids] == key
                maybe, ids = maybe[sure], ids[sure]
                piece[start + length, length - 1, maybe] = ids
                weight[start + length, length - 1, maybe] = self.weights[ids]
        total = np.ones((width + 1, n))
        share = np.ones((width + 1, most, n), np.float32)
        for end in range(1, width + 1):
            lengths = min(most, end)
            running = np.cumsum(weight[end, :lengths] * total[end - lengths : end][::-1], axis=0)
            total[end] = running[-1]
            np.divide(running, running[-1], out=share[end, :lengths], casting="same_kind")
        return np.ascontiguousarray(share.transpose(2, 0, 1)), piece

    def _sample(self, units: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all units in order, and how many each has."""
        found = pa.array(units, pa.string()).dictionary_encode()
        which, distinct = found.indices.to_numpy().astype(np.int64), found.dictionary.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        # lattices are built for units of similar length together
        by_length = np.argsort(lengths, kind="stable")
        places = np.empty_like(by_length)
        places[by_length] = np.arange(len(by_length))
        places = places[which]
        order = np.argsort(places)
        lengths, distinct = lengths[by_length], distinct[by_length]
        drawn = []
        counts = np.zeros(len(units), np.int64)
        limits = np.searchsorted(lengths, (0, 8, 12, 16, 63), side="right")
        for first, beyond, width in zip(limits[:-1], limits[1:], (8, 12, 16, 63), strict=True):
            for at in range(first, beyond, LATTICES_AT_ONCE):
                to = min(at + LATTICES_AT_ONCE, beyond)
                chars = distinct[at:to].astype(f"U{width}").view(np.uint32).reshape(-1, width)
                share, piece = self._lattice(chars)
                active = order[slice(*np.searchsorted(places, (at, to), sorter=order))]
                place = places[active] - at
                end = lengths[places[active]]
                step = 0
                while len(active):
                    dice = (mixed(seeds[active] + np.uint64(step)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
                    taken = (share[place, end] <= dice[:, None]).sum(axis=1)
                    ids = piece[end, taken, place]
                    code = np.where(ids == len(self.written), -1 - chars[place, end - taken - 1].astype(np.int64), ids)
                    drawn.append((active, np.full(len(active), step), code))
                    end = end - taken - 1
                    counts[active] += 1
                    more = end > 0
                    active, place, end, step = active[more], place[more], end[more], step + 1
        out = np.zeros(counts.sum(), np.int64)
        last = np.cumsum(counts) - 1
        for active, step, code in drawn:
            out[last[active] - step] = code
        return self._as_bytes(out, counts)

    def _as_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put byte pieces in place of the characters that no piece spells."""
        bare = np.flatnonzero(ids < 0)
        if not len(bare):
            return ids.astype(np.int32), counts
        kinds, kind = np.unique(-1 - ids[bare], return_inverse=True)
        spelt = [self.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in kinds]
        size = np.ones(len(ids), np.int64)
        size[bare] = np.array([len(s) for s in spelt])[kind]
        start = np.cumsum(size) - size
        out = np.repeat(ids, size)
        for k, s in enumerate(spelt):
            own = start[bare[kind == k]]
            for i, b in enumerate(s):
                out[own + i] = b
        unit = np.repeat(np.arange(len(counts)), counts)
        return out.astype(np.int32), np.bincount(unit, size, len(counts)).astype(np.int64)

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of each text, drawn by its key."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        units: list[str] = []
        owners: list[tuple[int, int, int]] = []

        def flush() -> None:
            if not units:
                return
            seeds = np.concatenate([mixed(np.arange(first, first + n, dtype=np.uint64) + mixed(np.array([keys[i] & 0xFFFFFFFFFFFFFFFF], np.uint64))) for i, first, n in owners])
            ids, counts = self._sample(units, seeds)
            ends = np.cumsum(counts)
            at = before = 0
            for i, _, n in owners:
                at += n
                found[i].append(ids[before : ends[at - 1]])
                before = ends[at - 1]
            units.clear()
            owners.clear()

        for i, text in enumerate(texts):
            # the model puts a space before every text
            own = UNIT.findall(" " + text) if text else []
            for first in range(0, len(own), UNITS_AT_ONCE):
                part = own[first : first + UNITS_AT_ONCE]
                units += part
                owners.append((i, first, len(part)))
                if len(units) >= UNITS_AT_ONCE:
                    flush()
        flush()
        return [np.concatenate(f) if f else np.zeros(0, np.int32) for f in found]

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of pieces."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model's bytes, from ``folder`` or else the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def sampled_pieces(docs: DataFrame, model: bytes, smoothing: float = 1.0) -> DataFrame:
    """(doc_id, pieces, n_pieces, restored) for every row's whole text.

    ``restored`` says whether decoding gives the exact text back. A null text
    counts as empty and has no pieces. Rows with equal ids and texts get equal
    pieces; a null doc_id counts as 0 in the draw.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(model, smoothing)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                found = sampler.encode(texts, [k or 0 for k in batch.column(0).to_pylist()])
                ends = np.cumsum([0, *map(len, found)])
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int32)]), pa.int32()))
                same = pa.array([sampler.decode(f.tolist()) == t for f, t in zip(found, texts, strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays([batch.column(0), pieces, pa.array(np.diff(ends), pa.int32()), same], ["doc_id", "pieces", "n_pieces", "restored"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, pieces array<int>, n_pieces int, restored boolean")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """A sampled segmentation of every row of ``documents``."""
    return sampled_pieces(read_table(spark, tables, "documents", "doc_id", "text"), read_model())
