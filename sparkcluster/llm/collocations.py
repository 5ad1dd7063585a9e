"""Phrases whose words stand together more often than chance would put them.

All phrases of up to five words are counted exactly, one length after the other.
A phrase can't be frequent unless both phrases one word shorter are, so a bitmap
of the frequent phrases of one length spares most of the next length's counting;
false hits cost time, never a wrong count. Most pairs of frequent words are rare
all the same, so pairs are first counted by a short hash, and by their text only
where that hash is frequent.

Each task counts in a trie of words with hash tables as leaves. A leaf that grows
too large bursts into one for each next word. When the trie is full, its largest
tables leave as sorted runs, and Spark merges all runs of a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcluster.llm.storage import slices, stored
from sparkcluster.sources.tables import read_table

LEAST = 100
LONGEST = 5
BEST = 2000
PARTS = 64
"""Parts in which a language's phrases are ranked first."""

KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
"""What a byte is: part of a word, a space, or the end of a piece. All bytes of other characters are 0."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

FACTOR = np.uint64(0x9E3779B97F4A7C15)

BURST = 4096
"""Phrases a hash table holds before it bursts."""

HELD = 500_000
"""Phrases a task's trie holds before it gives some away."""

SPILLED = 100_000
"""Phrases after which a run ends, about."""

COUNTED_BYTES = 1 << 24
"""Text counted at once, before its phrases go into the trie."""

HEAVY_SHARE = 1000
"""A first word with over one in so many words is heavy: its phrases are merged apart, not in one partition."""

BITS_A_PHRASE, LEAST_BITS, MOST_BITS = 16, 16, 28
"""Size of a bitmap: 16 places for each phrase, between 2**16 and 2**28 places."""

PREFIXES = 1 << 16
"""Parts that prefixes are dealt to by a hash."""

RUN = "prefix int, lang string, phrase string, n long"


class Words:
    """The words of some texts of one language, in order."""

    def __init__(self, texts: pa.StringArray):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        kind = KIND[data]
        inside = kind == 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        borders = offsets[:-1][np.diff(offsets) > 0] - offsets[0]
        first[borders] = inside[borders]
        starts = np.flatnonzero(first)
        lengths = np.add.reduceat(inside, starts, dtype=np.int32) if len(starts) else np.zeros(0, np.int32)
        ends = np.cumsum(np.append(0, lengths), dtype=np.int32)
        self.text = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside]]))
        new = np.zeros(len(starts) + 1, np.int32)
        new[np.searchsorted(starts, np.flatnonzero(kind == 2))] = 1
        new[np.searchsorted(starts, borders)] = 1
        self.piece = np.cumsum(new[:-1])
        found = self.text.dictionary_encode()
        self.which = found.indices.to_numpy()
        self.names = found.dictionary.to_pylist()
        self.hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.names], np.uint64)

    def marks(self, length: int, lang: np.uint64) -> np.ndarray:
        """A hash of the phrase of ``length`` words that starts at each word."""
        return phrase_marks([self.hashes[self.which[i : max(0, len(self.which) - length + 1 + i)]] for i in range(length)], lang)

    def frequent(self, length: int, lang: np.uint64, known: np.ndarray) -> np.ndarray:
        """Whether each phrase of ``length`` words lies in one piece and may be frequent.

        ``known`` is the bitmap of the phrases one word shorter.
        """
        n = max(0, len(self.which) - length + 1)
        found = is_marked(known, self.marks(length - 1, lang))
        return found[:n] & found[1 : n + 1] & (self.piece[:n] == self.piece[length - 1 :])

    def phrases(self, length: int, lang: np.uint64, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The distinct phrases that may be frequent, as rows of word numbers, and how often each occurs.

        ``known`` is the bitmap of the phrases one word shorter, but for pairs
        that of the pairs themselves. A phrase may come in several rows, whose
        numbers add up.
        """
        if known is None:
            return np.arange(len(self.names))[:, None], np.bincount(self.which, minlength=len(self.names))
        marks = self.marks(length, lang)
        if length == 2:
            at = np.flatnonzero(is_marked(known, marks) & (self.piece[:-1] == self.piece[1:]))
        else:
            at = np.flatnonzero(self.frequent(length, lang, known))
        at = at[np.argsort(marks[at])]
        rows = self.which[at[:, None] + np.arange(length)]
        new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)])
        return rows[new], np.diff(np.append(new, len(rows)))


def phrase_marks(words: list[np.ndarray], lang: np.uint64) -> np.ndarray:
    """Hashes of phrases from those of their first, second and further words."""
    total = np.zeros(len(words[0]), np.uint64)
    for own in words:
        total = (total ^ own) * FACTOR
        total ^= total >> np.uint64(29)
    return (total ^ lang) * FACTOR


def is_marked(known: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the bitmap ``known`` has the place of each mark."""
    place = marks >> np.uint64(64 - (len(known) * 8).bit_length() + 1)
    return (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Node(dict):
    """An inner node of the trie: a subtree or hash table for each next word."""


class PhraseTrie:
    """Counts of phrases, each a string of word numbers of four bytes that starts with its language."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.root: dict = {}
        self.size = 0

    def number(self, word: str) -> int:
        return self.numbers.setdefault(word, len(self.numbers))

    def add(self, lang: str, names: list[str], rows: np.ndarray, counts: np.ndarray) -> None:
        """Add phrases given as rows of places in ``names``."""
        used = np.unique(rows)
        own = np.zeros(len(names), ">u4")
        own[used] = [self.number(names[i]) for i in used.tolist()]
        keys = np.empty((len(rows), rows.shape[1] + 1), ">u4")
        # a language can't be taken for a word: none holds a line end
        keys[:, 0] = self.number(f"\n{lang}")
        keys[:, 1:] = own[rows]
        width = 4 * keys.shape[1]
        data = keys.tobytes()
        for at, n in zip(range(0, len(data), width), counts.tolist(), strict=True):
            self._count(data[at : at + width], n)

    def _count(self, key: bytes, n: int) -> None:
        node, above, last = self.root, None, b""
        while type(node) is Node:
            above, last, key = node, key[:4], key[4:]
            node = above.get(last)
            if node is None:
                node = above[last] = {}
        if key in node:
            node[key] += n
            return
        node[key] = n
        self.size += 1
        if len(node) > BURST and len(key) > 4:
            burst = Node()
            for rest, count in node.items():
                burst.setdefault(rest[:4], {})[rest[4:]] = count
            if above is None:
                self.root = burst
            else:
                above[last] = burst

    def _tables(self, above: Node | None, last: bytes, node: dict, before: bytes) -> Iterator[tuple[Node | None, bytes, dict, bytes]]:
        """Each hash table in or below ``node``: the node above it, its key there, itself, and how its phrases begin."""
        if type(node) is Node:
            for key, below in node.items():
                yield from self._tables(node, key, below, before + key)
        else:
            yield above, last, node, before

    def spill(self, most: int) -> Iterator[list[tuple[bytes, int]]]:
        """Take out the largest hash tables, each as a whole, until at most ``most`` phrases stay.

        The trie is walked once, however many tables leave.
        """
        if self.size <= most:
            return
        run: list[tuple[bytes, int]] = []
        for above, last, table, before in sorted(self._tables(None, b"", self.root, b""), key=lambda t: len(t[2]), reverse=True):
            run += [(before + rest, n) for rest, n in table.items()]
            self.size -= len(table)
            if above is not None:
                del above[last]
            if self.size <= most or len(run) >= SPILLED:
                yield run
                run = []
            if self.size <= most:
                break
        if not self.size:
            self.root = {}

    def as_run(self, phrases: list[tuple[bytes, int]], heavy: np.ndarray) -> pa.RecordBatch:
        """``phrases`` in the order of their text, with the prefix that each is merged under."""
        keys = np.frombuffer(b"".join(k for k, _ in phrases), ">u4").reshape(len(phrases), -1).astype(np.int64)
        used, place = np.unique(keys, return_inverse=True)
        place = place.reshape(keys.shape)
        every = list(self.numbers)
        names = [every[i] for i in used.tolist()]
        hashes = np.array([xxhash.xxh64_intdigest(n) for n in names], np.uint64)
        words = pa.array(names, pa.string())
        lang = hashes[place[:, 0]]
        marks = phrase_marks([hashes[place[:, i]] for i in range(1, place.shape[1])], lang)
        first = phrase_marks([hashes[place[:, 1]]], lang)
        text = pc.binary_join_element_wise(*[words.take(pa.array(place[:, i])) for i in range(1, place.shape[1])], " ")
        columns = {
            "prefix": (np.where(np.isin(first, heavy), marks, first) % np.uint64(PREFIXES)).astype(np.int32),
            "lang": pc.utf8_slice_codeunits(words.take(pa.array(place[:, 0])), 1),
            "phrase": text,
            "n": pa.array([n for _, n in phrases], pa.int64()),
        }
        return pa.RecordBatch.from_pydict(columns).sort_by([("lang", "ascending"), ("phrase", "ascending")])


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of each language in batches of (lang, text), some texts at a time."""
    for whole in batches:
        for batch in slices(whole, 1, COUNTED_BYTES):
            for lang in batch.column(0).unique():
                own = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                yield lang.as_py(), Words(own)


def with_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (lang, phrase, n) with the hash that a phrase has in texts."""
    for batch in batches:
        marks = [
            phrase_marks([np.array([xxhash.xxh64_intdigest(w)], np.uint64) for w in phrase.split(" ")], np.uint64(xxhash.xxh64_intdigest(f"\n{lang}")))[0]
            for lang, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        ]
        yield batch.append_column("mark", pa.array(np.array(marks, np.uint64).view(np.int64)))


def count_phrases(texts: DataFrame, length: int, known: Broadcast | None, heavy: np.ndarray, least: int, held: int) -> DataFrame:
    """(lang, phrase, n, mark) of all phrases of ``length`` words with at least ``least`` occurrences.

    Of single words, also how many there are in all, as the empty phrase.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for lang, words in by_language(batches):
            if length == 1:
                total = len(words.which)
                yield pa.RecordBatch.from_pylist([{"prefix": 0, "lang": lang, "phrase": "", "n": total}], runs_schema)
            if not len(words.which):
                continue
            rows, counts = words.phrases(length, np.uint64(xxhash.xxh64_intdigest(f"\n{lang}")), known and known.value)
            trie.add(lang, words.names, rows, counts)
            if trie.size > held:
                for run in trie.spill(held // 2):
                    yield trie.as_run(run, heavy)
            if len(trie.numbers) > held:
                for run in trie.spill(0):
                    yield trie.as_run(run, heavy)
                trie = PhraseTrie()
        for run in trie.spill(0):
            yield trie.as_run(run, heavy)

    runs_schema = pa.schema([("prefix", pa.int32()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
    merged = texts.mapInArrow(runs, RUN).repartition("prefix").groupBy("prefix", "lang", "phrase").agg(F.sum("n").alias("n"))
    frequent = merged.where((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", "n")
    return stored(frequent.mapInArrow(with_marks, "lang string, phrase string, n long, mark long"), "phrases")


def bitmap_bits(phrases: int, most: int = MOST_BITS) -> int:
    """The bits of a mark that a bitmap of so many phrases tells apart."""
    return min(max((BITS_A_PHRASE * phrases).bit_length(), LEAST_BITS), most)


def bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for the mark of each phrase. Its size is bounded, however many there are."""
    size = bitmap_bits(phrases.count())
    place = F.shiftrightunsigned("mark", 64 - size) + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    known = np.zeros(1 << size >> 3, np.uint8)
    for row in rows.toLocalIterator():
        own = np.frombuffer(row.bits, np.uint8)
        known[(row.part - 1) * len(own) : row.part * len(own)] = own
    return known


def likely_pairs(texts: DataFrame, known: Broadcast, total: int, least: int) -> np.ndarray:
    """A bitmap of all pairs with at least ``least`` occurrences, and few others.

    ``known`` is the bitmap of the frequent words, ``total`` the number of all
    words. Pairs are counted by the first bits of their marks: those that share
    them count together, so no frequent pair is missed.
    """
    # there are at most as many pairs as words, so a bitmap of some of them never tells more bits apart
    rest = np.uint64(64 - bitmap_bits(total, most=64))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in by_language(batches):
            salt = np.uint64(xxhash.xxh64_intdigest(f"\n{lang}"))
            marks, counts = np.unique(words.marks(2, salt)[words.frequent(2, salt, known.value)] >> rest, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((marks << rest).view(np.int64)), pa.array(counts)], ["mark", "n"])

    # most marks come once in a task, so they are only added up after the shuffle
    merged = texts.mapInArrow(counted, "mark long, n long").repartition("mark").groupBy("mark").agg(F.sum("n").alias("n"))
    return bitmap(stored(merged.where(F.col("n") >= least).select("mark"), "phrases"))


def frequent_stretches(texts: DataFrame, known: Broadcast) -> DataFrame:
    """(lang, text): what is left of the texts for phrases of three words and more.

    ``known`` is the bitmap of the frequent pairs. Stretches stand on a line each.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in by_language(batches):
            if len(words.which) < 3:
                continue
            start = np.zeros(len(words.which) + 2, bool)
            found = words.frequent(3, np.uint64(xxhash.xxh64_intdigest(f"\n{lang}")), known.value)
            start[2 : 2 + len(found)] = found
            # start[i + 2] belongs to word i, which goes on if it is the first or second of three
            goes_on = start[2:] | start[1:-1]
            keep = goes_on | start[:-2]
            ends = pa.array([" ", "\n"]).take(pa.array((~goes_on[keep]).astype(np.int8)))
            joined = pc.binary_join_element_wise(words.text.filter(pa.array(keep)), ends, "")
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(joined)], pa.int32()), joined), "")
            yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), text], ["lang", "text"])

    return stored(texts.mapInArrow(kept, "lang string, text string"), "stretches")


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, held: int = HELD) -> DataFrame:
    """(lang, phrase, words, n): every phrase of up to ``longest`` words that occurs ``least`` times.

    The empty phrase counts all words of its language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found, known, heavy = [], None, np.zeros(0, np.uint64)
    for length in range(1, longest + 1):
        if length == 3:
            texts = frequent_stretches(texts, known)
        own = count_phrases(texts, length, known, heavy, least, held)
        found.append(own.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(length).alias("words"), "n"))
        own = own.where("phrase <> ''")
        if length == 1:
            total = found[0].where("words = 0").agg(F.sum("n")).first()[0] or 0
            heavy = np.array([r.mark for r in own.where(F.col("n") * HEAVY_SHARE > total).select("mark").collect()], np.int64).view(np.uint64)
        if length < longest:
            known = spark.sparkContext.broadcast(bitmap(own))
        if length == 1 < longest:
            known = spark.sparkContext.broadcast(likely_pairs(texts, known, total, least))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST, held: int = HELD) -> DataFrame:
    """Each language's ``best`` phrases: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased from A to Z and end a piece at . , ; : ! ? and line
    ends. A phrase occurs ``a`` times, and a language has ``n`` words. Cut in
    two, whose halves occur ``l`` and ``r`` times, it scores 1000 a n / (l r),
    rounded down, at its weakest cut. Phrases that never occur outside a longer
    frequent one are left to that.

    A null language is ``und``, a null text empty. Repeated rows count each. An
    empty table gives no rows. ``held`` bounds the memory of a task: the phrases
    that it counts before it hands some on.
    """
    counts = phrase_counts(docs, least, longest, held)
    known = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), "n")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    inner = "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), i -> array_join(slice(split(phrase, ' '), i, s), ' '))))"
    within = phrases.where("words > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")
    cuts = own.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    cuts = cuts.join(known.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(counts.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    # products of three counts pass 64 bits
    a, l, r, n = (F.col(c).cast("decimal(17,0)") for c in "alrn")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, l * r).cast("long")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    ranked = weakest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
    # the best of each part first, so that no task sorts all phrases of a common language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for parts in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*parts).orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The collocations of all ``documents``, by language."""
    return collocations(read_table(spark, tables, "documents", "lang", "text"))
