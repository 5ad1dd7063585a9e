import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkcluster.llm import token_files
from sparkcluster.llm.token_files import Encoder, TokenFile, document_token_index, pack, read_token_files, read_vocabulary, token_file, token_index, unpack, write_token_files


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_packing_comes_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    data = pack(ids, bits)
    assert len(data) == 16 * bits * 8
    assert (unpack(data, bits)[:1000] == ids).all()


def test_any_stretch_of_a_file():
    rng = np.random.default_rng(3)
    documents = [rng.integers(0, 49408, n).astype(np.uint32) for n in (1, 5000, 1, 0, 12_345)]
    file = TokenFile(token_file((4, 2), [None, None, -7, 8, 9], documents, 16) + b"\n")
    assert file.place == (4, 2)
    assert [d for d, _, _ in file.documents()] == [None, None, -7, 8, 9]
    assert all((a == b).all() for a, (_, _, b) in zip(documents, file.documents(), strict=True))
    every = np.concatenate(documents)
    for first, beyond in ((0, 0), (4095, 4097), (8192, 8192), (17_000, len(every)), (0, 64)):
        assert (file.ids(first, beyond) == every[first:beyond]).all()
    with pytest.raises(IndexError):
        file.ids(5, len(every) + 1)


def odd_texts():
    pieces = ["the", "The,", "ÉTÉ", "straße", "don't", "we'll", "'s", "a's!", "x.'s", "42", "a1b", "é", "́", "<|endoftext|>", "<|ENDOFTEXT|>", "中文", "\x01", " ", " ", "İ", "ΣΑΣ", "ŉ", "🙂.", "...", "ÀÿÞ?!", "_", "\x1c", "µ", "ªº"]
    rng = random.Random(4)
    return ["", " ", "\n\n", *("".join(rng.choice([*pieces, " ", "  ", "\t", "\r\n"]) for _ in range(rng.randrange(30))) for _ in range(3000))]


def test_word_by_word_equals_whole_texts(spark, sf001):
    whole = Tokenizer.from_buffer(read_vocabulary())
    own = Encoder(read_vocabulary())
    texts = odd_texts() + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    wanted = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    for at in range(0, len(texts), 700):
        # a slice keeps the offsets of the array that it is cut from
        got = own.encode(pa.array(texts, pa.string()).slice(at, 700))
        assert [g.tolist() for g in got] == wanted[at : at + 700]


def check_index(docs, index):
    whole = Tokenizer.from_buffer(read_vocabulary())
    at = 0
    wanted = []
    for doc_id, text in docs:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        wanted.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, index.collect()), key=lambda r: r[1]) == wanted


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 500)
    docs = [(i * 7 % 101 - 50, f"text number {i} " * (i % 9)) for i in range(101)] + [(None, "without an id"), (600, "long " * 200_000), (601, None)]
    frame = spark.createDataFrame([(*d, "x", 3) for d in docs], "doc_id long, text string, ids string, n int").repartition(5)
    write_token_files(frame, str(tmp_path / "files"), read_vocabulary())
    docs.sort(key=lambda d: (d[0] is not None, d[0]))
    check_index(docs, token_index(spark, str(tmp_path / "files")))
    read = {r.doc_id: r.ids for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    assert len(read) == len(docs)
    assert read[601] == [1]
    assert len(read[600]) == 200_001


def test_repeated_ids_and_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([(5, "same")] * 40 + [(5, "other"), (5, None)], "doc_id long, text string")
    write_token_files(frame, str(tmp_path / "files"), read_vocabulary())
    index = sorted(token_index(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert len(index) == 42
    assert [r.start for r in index] == np.cumsum([0, *(r.n_tokens for r in index)])[:-1].tolist()
    write_token_files(frame.limit(0), str(tmp_path / "none"), read_vocabulary())
    assert token_index(spark, str(tmp_path / "none")).count() == 0


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    check_index(docs, document_token_index(spark, sf001))
