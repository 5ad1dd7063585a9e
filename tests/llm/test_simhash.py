import itertools
import random

import numpy as np
import xxhash

from sparkcluster.llm.components import connected_components
from sparkcluster.llm.simhash import comparable, fingerprint, links_within, near_duplicates, one_per_group

SCHEMA = "doc_id long, text string, fp string, node long"


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    texts = ["", None, " \t\n", "One", "one", "A b", "naïve Straße É x"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 400]))]
        texts.append(" ".join(base))
        for _ in range(4):
            base = list(base)
            base[rng.randrange(len(base))] = "changed"
            texts.append("  ".join(base).upper())
    return texts


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i, t, "odd", 7) for i, t in enumerate(texts)]
    prints = {i: slow_fingerprint(t or "") for i, t in enumerate(texts)}
    assert all(fingerprint((t or "").encode()) == prints[i] for i, t in enumerate(texts))
    linked = [(i, j) for i, j in itertools.combinations(prints, 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = slow_components(prints, linked)
    got = near_duplicates(spark.createDataFrame([*rows, rows[9]], SCHEMA)).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert len(set(want.values())) < len(want)


def test_large_tiles_compare_only_what_can_be_close():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 2**64, (2, 1500), np.uint64)
    few_bits = (np.uint64(1) << rng.integers(0, 64, (3, 300), np.uint64)).sum(axis=0, dtype=np.uint64)
    b[:300] = a[:300] ^ few_bits
    a[600:900] = a[:300] ^ few_bits[::-1]
    for one, other in ((a, b), (a, None)):
        nodes = one if other is None else np.concatenate([one, other])
        second = one if other is None else other
        close = np.bitwise_count(one[:, None] ^ second) <= 3
        links = [(i, j + len(nodes) - len(second)) for i, j in np.argwhere(close).tolist()]
        roots = slow_components(range(len(nodes)), links)
        want = {int(nodes[i]): int(nodes[r]) for i, r in roots.items() if i != r}
        got = links_within(one, other, 3)
        assert dict(zip(*(x.tolist() for x in got), strict=True)) == want
        assert len(want) >= 300
        compared = sum(len(i) * len(j) for i, j in comparable(one, second, 3, other is None))
        assert compared < close.size / 5


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d", "x", 1), (2, "A B C D", "x", 1), (2, "A B C D", "x", 1), (9, "entirely other words here", None, None), (None, "a b c d", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(docs.where("doc_id is null or doc_id in (2, 9)").distinct().collect(), key=str)
    assert one_per_group(docs.limit(0)).count() == 0


def test_components_of_random_links(spark):
    rng = random.Random(5)
    chain = [(n, n + 1) for n in range(1000, 1060)]
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + chain + [(5, 5), (-3, 2000)]
    nodes = {n for pair in links for n in pair}
    want = slow_components(nodes, links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}
