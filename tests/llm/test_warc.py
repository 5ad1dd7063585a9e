import base64
import hashlib
import random

from pyspark.sql import functions as F

from sparkcluster.llm.warc import LoserTree, capture_order, merge_runs, read_runs, url_key, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def archived(spark, rows, path, **options):
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), path, **options)
    return merge_runs(read_runs(spark, path))


def test_archives_give_back_every_page(spark, tmp_path):
    # made-up payloads that look like record borders
    bodies = ["<p>é</p>", "", None, "WARC/1.1\r\n\r\n\r\nContent-Length: 3\r\n\r\n", "\r\n\r\n", "x" * 2_000_000, "same", "same"]
    rows = [(i, f"http://www.B{i % 4}.example/p?q={i}", bodies[i % 8], "clash") for i in range(60)]
    rows += [(61, None, "lonely", None), (62, "bad\r\nWARC-Type: x", "other", None), (None, "http://a.example", "nobody", None), (62, "bad\r\nWARC-Type: x", "other", None)]
    got = archived(spark, rows, str(tmp_path / "a")).collect()
    first = {}
    for page, _, html, _ in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    want = []
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        again = page is not None and first[html or ""] != page
        want.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if again else "response", first[html or ""] if again else None))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)
    keys = [capture_order(r.asDict()) for r in got]
    assert keys == sorted(keys)


def test_small_payloads_are_not_revisited(spark, tmp_path):
    rows = [(i, "u", "tiny" if i % 2 else "long enough", None) for i in range(6)]
    got = archived(spark, rows, str(tmp_path / "b"), least_bytes=5)
    assert {r.page_id for r in got.where(F.col("record_type") == "revisit").collect()} == {2, 4}
    assert archived(spark, rows[:0], str(tmp_path / "c")).count() == 0


def test_runs_merge_in_order():
    rng = random.Random(1)
    for n in range(12):
        runs = [sorted(({"url_key": rng.choice("abc"), "captured_at": str(rng.randrange(5)), "page_id": rng.randrange(99)} for _ in range(rng.randrange(9))), key=capture_order) for _ in range(n)]
        assert [capture_order(c) for c in LoserTree(runs)] == sorted(capture_order(c) for r in runs for c in r)


def test_keys_sort_by_domain():
    assert url_key("https://WWW.Shop.Example.com/A?b=1#c") == "com,example,shop)/a?b=1"
    assert url_key("http://[broken") == "http://[broken"
