import math
import os
import random
from collections import Counter

import pytest

from sparkcluster.llm.pieces import BYTE_SCORE, PieceSampler, read_model, sampled_pieces


@pytest.fixture(scope="module")
def sampler():
    return PieceSampler(read_model())


def all_ways(sampler, text):
    """Every segmentation of a short text into known pieces, with its probability."""
    names = {w.decode(): i for i, w in enumerate(sampler.written) if w.isascii() and i not in set(sampler.byte_ids)}
    ways = {(): 1.0}
    done = {}
    while ways:
        after = {}
        for ids, p in ways.items():
            at = sum(len(sampler.written[i]) for i in ids)
            if at == len(text):
                done[ids] = p
                continue
            for end in range(at + 1, len(text) + 1):
                i = names.get(text[at:end])
                if i is not None and sampler.weights[i] > 0:
                    after[*ids, i] = p * sampler.weights[i]
        ways = after
    total = sum(done.values())
    return {ids: p / total for ids, p in done.items()}


def test_samples_follow_the_piece_probabilities(sampler):
    want = all_ways(sampler, " there")
    n = 20_000
    got = Counter(tuple(ids.tolist()) for ids in sampler.encode(["there"] * n, list(range(n))))
    assert set(got) <= set(want)
    assert len(want) > 5
    for ids, p in want.items():
        assert abs(got[ids] / n - p) < 5 * math.sqrt(p * (1 - p) / n) + 1e-4


def test_any_text_comes_back(sampler):
    rng = random.Random(4)
    texts = ["", " ", "   ", "\n", "▁", "a▁ b", "x" * 1000, " " * 100 + "y", "naïve 漢字かな \U0001f600\x00\x01", "tail \0", "word " * 30_000]
    texts += ["".join(chr(rng.choice([32, 10, 97, 98, 233, 9601, 20013, 65536 + rng.randrange(999)])) for _ in range(rng.randrange(80))) for _ in range(300)]
    found = sampler.encode(texts, list(range(len(texts))))
    assert [sampler.decode(ids.tolist()) for ids in found] == texts
    alone = sampler.encode([texts[-1]], [len(texts) - 1])[0]
    assert alone.tolist() == found[-1].tolist()
    assert BYTE_SCORE < 0


def test_rows(spark, sampler):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, None), (2, "")], "doc_id long, text string")
    model = read_model(os.environ["TOKENIZER_DIR"])
    rows = sampled_pieces(docs, model).collect()
    assert rows[0] == rows[1]
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in rows)
    assert [r.n_pieces for r in rows[2:]] == [0, 0]
    assert sampled_pieces(docs.repartition(3), model).where("doc_id = 1").first().pieces == rows[0].pieces
    assert sampled_pieces(docs.limit(0), model).count() == 0
