import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sparkcluster.llm import collocations as module
from sparkcluster.llm.collocations import PhraseTrie, Words, bitmap, collocations, count_phrases, document_collocations, likely_pairs


def slow_collocations(docs, least, longest=5, best=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals["und" if lang is None else lang] += len(words)
            for k in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        longer[p[i:j]] = max(longer[p[i:j]], a)
        rows = []
        for p, a in frequent.items():
            if 100 * longer[p] >= 100 * a:
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


def made_up_texts(n=400):
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "é", "ÉTÉ", "中", "a\x0bb", "x-y", "United", "states", "\x1c", "now"]
    texts = []
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " !"]) for _ in range(rng.randrange(60)))
        if i % 4 == 0:
            text += " all rights reserved by the owner of this site. " * (i % 3)
        texts.append((text, ("en", "en", "fr", None, "und", "")[i % 6]))
    return [*texts, (None, "en"), ("", None), ("...", "only marks"), ("again and again " * 30_000, "fr")]


@pytest.mark.parametrize("held", [50, 1_000_000])
def test_collocations_equal_a_plain_count(spark, held):
    docs = made_up_texts()
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, n int, phrase string").repartition(6)
    got = sorted(map(tuple, collocations(frame, least=12, best=25, held=held).collect()))
    assert got == slow_collocations(docs, 12, best=25)
    assert len(got) > 60


def test_trie_counts_with_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(module, "BURST", 4)
    rng = np.random.default_rng(2)
    trie, wanted, got = PhraseTrie(), Counter(), Counter()
    names = [f"w{i}" for i in range(9)]
    for step in range(60):
        rows = rng.integers(0, 9, (30, 3))
        counts = rng.integers(1, 5, 30)
        trie.add("en", names, rows, counts)
        for row, n in zip(rows.tolist(), counts.tolist(), strict=True):
            wanted[" ".join(names[i] for i in row)] += n
        for run in trie.spill(200 if step < 59 else 0):
            phrases = trie.as_run(run, np.zeros(0, np.uint64)).to_pydict()
            assert phrases["phrase"] == sorted(phrases["phrase"])
            got.update(dict(zip(phrases["phrase"], phrases["n"], strict=True)))
    assert trie.size == 0
    assert got == wanted


def test_many_small_tables_leave_in_one_run(monkeypatch):
    monkeypatch.setattr(module, "BURST", 4)
    trie = PhraseTrie()
    trie.add("en", [f"w{i}" for i in range(3000)], np.arange(3000)[:, None].repeat(2, axis=1), np.ones(3000, int))
    (run,) = trie.spill(2000)
    assert len(run) == 1000
    assert trie.size == 2000


def test_rare_pairs_of_frequent_words_are_not_counted_by_text(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(rng.choice(words) for _ in range(100)) + ". stand together. stand apart" for _ in range(300)]
    texts += ["stand together"] * 50
    frame = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(5)
    none = np.zeros(0, np.uint64)
    known = spark.sparkContext.broadcast(bitmap(count_phrases(frame, 1, None, none, 301, 1000).where("phrase <> ''")))
    likely = likely_pairs(frame, known, 300 * 104 + 100, 301)
    own = Words(pa.array(texts, pa.string()))
    rows, counts = own.phrases(2, np.uint64(xxhash.xxh64_intdigest("\nen")), likely)
    found = Counter()
    for row, n in zip(rows.tolist(), counts.tolist(), strict=True):
        found[" ".join(own.names[i] for i in row)] += n
    assert found["stand together"] == 350
    assert len(found) < 20


def test_score_past_64_bits(spark, monkeypatch):
    rows = [("en", "", 0, 10**15), ("en", "a", 1, 3 * 10**14), ("en", "b", 1, 7 * 10**13), ("en", "a b", 2, 6 * 10**13)]
    monkeypatch.setattr(module, "phrase_counts", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, words int, n long"))
    (row,) = collocations(spark.range(0)).collect()
    assert row.score == 1000 * 6 * 10**13 * 10**15 // (3 * 10**14 * 7 * 10**13)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_whole_table(spark, sf001):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, document_collocations(spark, sf001).collect())) == slow_collocations(docs, 100)
