"""Token ids of a corpus in bit-packed binary files.

Texts are encoded where they lie; only their ids move, into the order of the
documents. Each id takes the fewest bits that the vocabulary needs. A file holds
whole documents:

* a header: format, bits, ids in a block, the file's place, and its numbers of
  ids, documents and documents without an id;
* where each block begins, counted from the start of the file, and where the last ends;
* the id of each document, then the end of each document, counted in ids;
* the blocks.

All numbers are little-endian. 64 ids fill ``bits`` whole 64-bit words, so NumPy
unpacks a block with a few operations on whole columns, and any stretch of ids
is read without the blocks around it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkcluster.llm.mixing import numbered
from sparkcluster.llm.storage import slices, stored
from sparkcluster.session import fresh_dir
from sparkcluster.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
"""The id that closes each document."""

FORMAT = b"IDBITS01"
HEADER = struct.Struct("<8sIIqqqqq")
TOGETHER = 64
BLOCK_IDS = 4096
FILE_IDS = 1 << 22
"""A file ends with the document that reaches this many ids."""

MOST_WORDS = 1 << 18
"""Words whose ids an encoder remembers."""


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, the last group filled up with zeros."""
    groups = np.zeros((-(-len(ids) // TOGETHER), TOGETHER), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(groups), bits), np.uint64)
    for i in range(TOGETHER):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(data: bytes | memoryview, bits: int) -> np.ndarray:
    """The ids that :func:`pack` wrote, and the zeros after them."""
    words = np.frombuffer(data, "<u8").reshape(-1, bits)
    ids = np.empty((len(words), TOGETHER), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for i in range(TOGETHER):
        word, shift = divmod(i * bits, 64)
        part = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            part = part | words[:, word + 1] << np.uint64(64 - shift)
        ids[:, i] = part & mask
    return ids.reshape(-1)


def token_file(place: tuple[int, int], doc_ids: list[int | None], documents: list[np.ndarray], bits: int) -> bytes:
    """A file of ``documents``; those without an id come first."""
    ids = np.concatenate([*documents, np.zeros(0, np.uint32)])
    blocks = [pack(ids[at : at + BLOCK_IDS], bits) for at in range(0, len(ids), BLOCK_IDS)]
    begin = HEADER.size + 8 * (len(blocks) + 1 + 2 * len(documents))
    return b"".join(
        [
            HEADER.pack(FORMAT, bits, BLOCK_IDS, *place, len(ids), len(documents), sum(d is None for d in doc_ids)),
            np.cumsum([begin, *map(len, blocks)]).astype("<i8").tobytes(),
            np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
            np.cumsum([len(d) for d in documents]).astype("<i8").tobytes(),
            *blocks,
        ]
    )


class TokenFile:
    """Reads a file's documents, or any stretch of its ids, from its bytes or a memory map."""

    def __init__(self, data: bytes | memoryview):
        self.data = memoryview(data)
        kind, self.bits, self.block, part, turn, self.n_ids, n, without = HEADER.unpack_from(data)
        if kind != FORMAT:
            raise ValueError("not a file of packed token ids")
        self.place = part, turn
        n_blocks = -(-self.n_ids // self.block)
        self.offsets = np.frombuffer(data, "<i8", n_blocks + 1, HEADER.size)
        own = np.frombuffer(data, "<i8", 2 * n, HEADER.size + 8 * (n_blocks + 1))
        self.doc_ids = [None] * without + own[without:n].tolist()
        self.ends = own[n:]

    def ids(self, first: int, beyond: int) -> np.ndarray:
        """The ids from ``first`` up to but not including ``beyond``."""
        if not 0 <= first <= beyond <= self.n_ids:
            raise IndexError(f"ids {first} to {beyond} of {self.n_ids}")
        if first == beyond:
            return np.zeros(0, np.uint32)
        low, high = first // self.block, (beyond - 1) // self.block + 1
        found = unpack(self.data[self.offsets[low] : self.offsets[high]], self.bits)
        return found[first - low * self.block : beyond - low * self.block]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(id, first place, token ids) of each document."""
        found = self.ids(0, self.n_ids)
        at = 0
        for doc_id, end in zip(self.doc_ids, self.ends.tolist(), strict=True):
            yield doc_id, at, found[at:end]
            at = end


def gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``which`` of ``ids``, end to end, and the length of each."""
    size = sizes[which]
    ends = np.cumsum(size)
    return ids[np.repeat(starts[which] - (ends - size), size) + np.arange(size.sum())], size


class Encoder:
    """Token ids of texts by a vocabulary, given as the JSON of the tokenizers library.

    With ``by_word``, stretches between white space are encoded once each and
    their ids remembered. This is exact for vocabularies that drop white space.
    A word of plain letters goes straight to the model, and so do the marks after it.
    """

    LETTERS = [chr(c) for c in (*range(0x61, 0x7B), *range(0xDF, 0x100)) if chr(c).isalpha()]
    TAIL = ".,;:!?"

    def __init__(self, vocabulary: bytes, by_word: bool = True):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.by_word = by_word
        self.spelt = {}
        letters = ""
        if by_word and self.tokenizer.normalizer and self.tokenizer.pre_tokenizer:
            for c in self.LETTERS:
                # letters that stay within a word, and how the vocabulary spells them
                lower, upper = ([p for p, _ in self._pieces(f"a{x}a")] for x in (c, c.upper()))
                if len(lower) == 1 and lower[0][:1] == lower[0][-1:] == "a":
                    self.spelt[ord(c)] = lower[0][1:-1]
                    letters += c + (c.upper() if lower == upper and len(c.upper()) == 1 and c.upper().lower() == c else "")
        # without such letters nothing is plain
        self.plain = f"^(?P<stem>[{letters or '^\\x00-\\x{10FFFF}'}]+)(?P<tail>[{self.TAIL}]*)$"
        self._forget()

    def _pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))

    def _forget(self) -> None:
        self.known = {"": 0}
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _places(self, words: list[str], encode: Callable[[list[str]], list[list[int]]]) -> np.ndarray:
        """The number of each word among the remembered ones; ``encode`` gives the ids of new words."""
        new = [w for w in words if w not in self.known]
        found = encode(new)
        self.known.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new)), strict=True))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _stems(self, words: list[str]) -> list[list[int]]:
        model = self.tokenizer.model
        return [[t.id for t in model.tokenize(w.translate(self.spelt))] for w in words]

    def _tails(self, keys: list[str]) -> list[list[int]]:
        letter, *after = self._whole(["a", *("a" + key[1:] for key in keys)])
        return [ids[len(letter) :] for ids in after]

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return [np.array(ids, np.uint32) for ids in self._whole(texts.to_pylist())]
        if len(self.known) > MOST_WORDS:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        found = split.flatten().dictionary_encode()
        words = found.dictionary
        parts = pc.extract_regex(words, self.plain)
        is_plain = parts.is_valid()
        # each word is a stem and a tail; other words are whole, with an empty tail
        halves = np.zeros((len(words), 2), np.int64)
        other = pc.invert(is_plain)
        halves[other.to_numpy(zero_copy_only=False), 0] = self._places(words.filter(other).to_pylist(), self._whole)
        parts = parts.filter(is_plain)
        stems = pc.utf8_lower(parts.field("stem")).dictionary_encode()
        # no word holds a space, so tails can't be taken for words
        tails = pc.binary_join_element_wise(" ", parts.field("tail"), "").dictionary_encode()
        plain = is_plain.to_numpy(zero_copy_only=False)
        halves[plain, 0] = self._places(stems.dictionary.to_pylist(), self._stems)[stems.indices.to_numpy()]
        halves[plain, 1] = self._places(tails.dictionary.to_pylist(), self._tails)[tails.indices.to_numpy()]
        own, size = gather(self.ids, self.starts, self.sizes, halves.reshape(-1))
        sizes = size.reshape(-1, 2).sum(axis=1)
        ids, size = gather(own, np.cumsum(sizes) - sizes, sizes, found.indices.to_numpy())
        edges = np.append(0, np.cumsum(size))[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [ids[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]


@lru_cache(1)
def encoder(vocabulary: bytes, by_word: bool) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(vocabulary, by_word)


def write_token_files(docs: DataFrame, path: str, vocabulary: bytes, end_id: int = END_ID, by_word: bool = True) -> None:
    """Write the ids of all texts, each closed by ``end_id``, into the new folder ``path``.

    Documents come in ascending order of doc_id, null first; rows of one id in
    the order of a hash of their texts. A null text counts as empty, repeated
    rows are written as often, and an empty table leaves a folder without files.
    """
    bits = encoder(vocabulary, by_word).bits
    if end_id >> bits:
        raise ValueError(f"end id {end_id} is not in the vocabulary")
    stored_as = np.dtype("<u2" if bits <= 16 else "<u4")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary, by_word)
        for whole in batches:
            for batch in slices(whole, 2):
                ids = [np.append(i, end_id).astype(stored_as) for i in own.encode(batch.column(2))]
                sizes = pa.array([len(i) for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes, pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "tie", "n", "ids"])

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, turn = TaskContext.get().partitionId(), 0
        doc_ids, documents, size = [], [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([token_file((part, turn), doc_ids, documents, bits)], pa.binary())], ["file"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                documents.append(np.frombuffer(ids.as_buffer(), stored_as).astype(np.uint32))
                size += len(documents[-1])
                if size >= FILE_IDS:
                    yield file()
                    doc_ids, documents, size, turn = [], [], 0, turn + 1
        if documents:
            yield file()

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("tie"), text.alias("text"))
    ids = stored(rows.mapInArrow(encoded, "doc_id long, tie long, n long, ids binary"), "token_ids", "zstd")
    parts = 1 + (ids.agg(F.sum("n")).first()[0] or 0) // FILE_IDS
    ordered = ids.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "ids")
    # the text writer passes bytes on as they are, and adds a line end after them
    packed = ordered.mapInArrow(files, "file binary").select(F.col("file").cast("string"))
    packed.write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) of every document in the files of ``path``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                doc_ids, _, ids = zip(*TokenFile(content.as_buffer()).documents(), strict=True)
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), lists], ["doc_id", "ids"])

    return _files(spark, path).mapInArrow(read, "doc_id long, ids array<int>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where the documents in the files of ``path`` stand, counted over all files.

    (doc_id, start, n_tokens, ids_crc32): the ids of all documents before it,
    its own number, and their checksum as unsigned 32-bit integers.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64()) for n in ("bucket", "turn", "doc_id", "at", "n_tokens", "ids_crc32")])
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                rows = [(*file.place, doc_id, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc_id, at, ids in file.documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], schema=schema)

    documents = stored(_files(spark, path).mapInArrow(listed, "bucket long, turn long, doc_id long, at long, n_tokens long, ids_crc32 long"), "token_index")
    sizes = documents.groupBy("bucket", "turn").agg(F.sum("n_tokens").alias("n")).withColumns({"all": F.lit(0), "part": F.col("bucket")})
    before = numbered(sizes, "all", ["turn"], "n", "before").select(F.col("part").alias("bucket"), "turn", "before")
    return documents.join(before, ["bucket", "turn"]).select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """A vocabulary's bytes, from ``folder`` or else the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_token_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all ``documents`` and list what the files hold."""
    path = fresh_dir(spark, "token_files")
    write_token_files(read_table(spark, tables, "documents", "doc_id", "text"), path, read_vocabulary())
    return token_index(spark, path)
