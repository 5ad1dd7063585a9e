import re
from collections import Counter, defaultdict
from itertools import permutations

from sparkcluster.llm.filter_audit import audit_filters, document_filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_audit(docs, labels):
    """Every order applied to every document, one after the other."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good, toxic = ({d for d, *marks in labels if d is not None and marks[i] == 1} for i in (0, 1))
    rows, removed_by = defaultdict(Counter), Counter()
    for doc_id, text, lang in docs:
        text, part = text or "", lang or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > first[text],
        }
        for order in permutations("ABCDE"):
            here = True
            for step, name in enumerate(order, 1):
                row = rows[part, "".join(order), step]
                removed = here and fails[name]
                row["redundant"] += fails[name] and not here
                row["unique_fails"] += fails[name] and sum(fails.values()) == 1
                here = here and not removed
                row["kept"] += here
                row["removed"] += removed
                row["good_lost"] += removed and doc_id in good
                row["toxic_lost"] += removed and doc_id in toxic
                removed_by[part, name] += removed
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {key: (*(row[n] for n in names), removed_by[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def made_up_rows():
    long = " ".join(f"w{i}" for i in range(210))
    texts = [long, long + " #", "again " * 300, "again " * 300 + "$", "SHOUT " * 250, "", None, " \t\n", "short", long.upper(), "é" * 40 + " |", "long " * 60_000]
    docs = [(i, texts[i * 7 % len(texts)], ("en", "de", None, "")[i % 4]) for i in range(90)]
    docs += [(5, texts[0], "en")] * 3 + [(None, long, "en"), (None, "only here", "en"), (200, "once more", "fr"), (150, "once more", "fr"), (150, "once more", "fr")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 90, 2)] + [(4, 1, None), (4, None, 0), (None, 1, 1), (999, 1, 1)]
    return docs, labels


def frames(spark, docs, labels):
    # columns of one name in both tables must not clash
    wide = [(*d, True, 7) for d in docs]
    return spark.createDataFrame(wide, "doc_id long, text string, lang string, good boolean, docs int"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_audit_equals_applying_every_order(spark):
    docs, labels = made_up_rows()
    got = audit_filters(*frames(spark, docs, labels)).collect()
    wanted = slow_audit(docs, labels)
    assert len(got) == len(wanted) == 600 * 4
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == wanted


def test_empty_tables(spark):
    docs, labels = made_up_rows()
    assert audit_filters(*frames(spark, [], [])).count() == 0
    assert {r.good_lost for r in audit_filters(*frames(spark, docs[:9], [])).collect()} == {0}


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    got = document_filter_audit(spark, sf001).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == slow_audit(docs, labels)
