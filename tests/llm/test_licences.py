import textwrap

from sparkcluster.llm.licence_texts import LICENCES
from sparkcluster.llm.licences import find_licences, known_digests


def test_whole_texts_are_recognised(spark):
    mit = LICENCES["MIT"][0]
    commented = "/*\n * Copyright (c) 2031 Invented Holder, Inc.\n * All rights reserved.\n" + "".join(f" *  {x}\n" for x in mit.replace("sublicense", "sub-licence").splitlines()) + " */"
    rows = [(1, mit), (2, commented), (3, "Intro.\n" + mit), (4, None), (5, ""), (6, "LICENCED under the Apache Licence version 2.0"), (6, "LICENCED under the Apache Licence version 2.0"), (7, "word " * 200_000), (None, mit.upper())]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    got = [(r.doc_id, r.licence) for r in find_licences(docs, known_digests(spark)).collect()]
    want = [(1, "MIT"), (2, "MIT"), (3, None), (4, None), (5, None), (6, "Apache-2.0"), (6, "Apache-2.0"), (7, None), (None, "MIT")]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert find_licences(docs.limit(0), known_digests(spark)).count() == 0


def test_each_known_text_has_one_name(spark):
    assert known_digests(spark).count() == sum(map(len, LICENCES.values()))


def test_long_licences_are_recognised(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    texts = [max(LICENCES[name], key=len) for name in names]
    assert min(map(len, texts)) > 5000
    got = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known_digests(spark))
    assert [r.licence for r in got.orderBy("doc_id").collect()] == names


def test_line_breaks_and_notices_make_no_difference(spark):
    # invented holders
    notices = ["", "Copyright (c) 2031 Invented Holder, Inc. All rights reserved.", "© 2030, 2031 A. Nobody", "Copyright 2029 A. Nobody\nCopyright (C) 2031 B. Nobody", "Copyright Invented contributors"]
    rows = [(name, f"{notice}\n{text}") for name, own in LICENCES.items() for text in own for notice in notices]
    wrapped = [(name, textwrap.fill(text, width, break_long_words=False)) for name, text in rows for width in (20, 33, 47, 60, 72, 80, 100, 10**6)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wrapped)], "doc_id long, text string")
    got = {r.doc_id: r.licence for r in find_licences(docs, known_digests(spark)).collect()}
    assert [(name, text[:200]) for i, (name, text) in enumerate(wrapped) if got[i] != name] == []


def test_only_notices_are_left_out(spark):
    # an invented condition after the notice
    text = "Copyright (c) 2031 Invented Holder\n" + LICENCES["MIT"][0] + "Copyright holders may end this permission at any time."
    assert find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string"), known_digests(spark)).first().licence is None


def test_many_holders_and_no_lost_conditions(spark):
    mit = LICENCES["MIT"][0]
    # invented holders and conditions
    holders = "".join(f"Copyright (c) {2000 + i}-{2010 + i} Invented Holder{i} van Nowhere <h{i}@nowhere.example>\n" for i in range(14))
    listed = "Copyright (c) 2031 " + ", ".join(f"Person{i} O. Nobody" for i in range(60)) + " and other contributors. All rights reserved.\n"
    conditions = ["Commercial use is forbidden.", "Not For Commercial Use.", "NO COMMERCIAL USE.", "You may not sell it."]
    texts = [holders + mit, listed + mit]
    texts += [f"Copyright (c) 2031 Invented Holder. {c}\n{mit}" for c in conditions]
    texts += [f"{mit}\nCopyright (c) 2031 Invented Holder. {c}" for c in conditions]
    got = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known_digests(spark))
    assert [r.licence for r in got.orderBy("doc_id").collect()] == ["MIT", "MIT"] + [None] * 8
