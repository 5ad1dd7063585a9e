import math

import pytest

from pyspark.sql import functions as F

from sparkcluster.llm.mixing import block_of, block_start, mix, mixed_documents, schedule, targets


def made_up_documents(spark):
    rows = []
    for i in range(400):
        source = ("b", "a", None, "Z", "tiny")[0 if i % 3 == 0 else i % 5 if i % 5 < 4 or i < 20 else 0]
        rows.append((i, " ".join(f"w{i}x{j}" for j in range(i % 37)), source, 5, 1.0))
    rows += [(3, "same row twice ", "b", 15, 0.0)] * 9 + [(None, None, None, None, None), (900, "long " * 40_000, "a", 200_000, 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, target double")


def test_targets_reshare_what_small_sources_lack():
    assert targets([100, 100], [1, 1]) == [150.0, 150.0]
    assert targets([10, 1000, 1000], [5, 2, 1]) == pytest.approx([20, 2 / 3 * 2995, 2995 / 3])
    assert targets([10, 0], [1, 1], share=3) == [20.0, 0.0]
    assert targets([], []) == []


def test_schedule_fills_every_slot_evenly(spark):
    slots = [700, 0, 290, 9, 1]
    rows = schedule(spark, slots).collect()
    assert sorted((r.number, r["rank"]) for r in rows) == [(i, k) for i, n in enumerate(slots) for k in range(n)]
    for beginning in (100, 500, 900):
        seen = [0] * 5
        for r in rows:
            seen[r.number] += r.slot < beginning
        assert all(abs(n - beginning * w / 1000) <= 6 for n, w in zip(seen, slots))


def test_each_source_gives_its_target(spark):
    docs = made_up_documents(spark)
    pieces, sizes = mix(docs, block=64)
    taken = {r.row: r.taken for r in pieces.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken")).collect()}
    rows = sizes.collect()
    assert len(rows) == docs.count()
    by_source = {}
    for r in rows:
        assert taken.get(r.row, 0) <= 2 * r["size"]
        by_source.setdefault((r.source_size, r.target), []).append(taken.get(r.row, 0))
    for (_, target), own in by_source.items():
        assert abs(sum(own) - target) <= 1
    again = mix(docs.repartition(7), block=64)[0]
    assert sorted(again.collect()) == sorted(pieces.collect())


def test_mixed_rows_hold_the_words_taken(spark):
    docs = made_up_documents(spark)
    words = docs.select(F.sum(F.size(F.expr("filter(split(coalesce(text, ''), ' '), w -> w <> '')")))).first()[0]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert math.isclose(sum(len(r.text.split()) for r in rows), 1.5 * words, rel_tol=1e-3)
    assert sum(r.text == "same row twice " for r in rows) in range(9, 19)
    assert mixed_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("size", "blocks"), [(1, 1), (10, 3), (9, 3), (4097, 2), (10**13 + 7, 4_882_812_500)])
def test_blocks_cover_a_stream_of_any_length(spark, size, blocks):
    some = sorted({n for n in (0, 1, 2, blocks // 2, size % blocks, size % blocks - 1, blocks - 1) if 0 <= n < blocks})
    n, stream = F.col("n"), (F.lit(size).cast("long"), F.lit(blocks).cast("long"))
    begin, end = block_start(n, *stream), block_start(n + 1, *stream)
    rows = spark.createDataFrame([(i,) for i in some], "n long").select("n", begin.alias("begin"), end.alias("end"), block_of(begin, *stream).alias("first"), block_of(end - 1, *stream).alias("last")).collect()
    for r in rows:
        assert r.first == r.last == r.n
        assert r.end - r.begin in (size // blocks, size // blocks + 1)
        assert r.begin == r.n * (size // blocks) + min(r.n, size % blocks)
    assert rows[-1].end == size
