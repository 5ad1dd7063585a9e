"""How quality filters overlap, in every order they could run in.

What a filter removes depends on the filters before it. Documents that fail the
same filters behave alike in any order, so they are counted into one cell
first. Each cell is then folded across all orders of the filters, and the
weighted steps of all cells are added up.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcluster.sources.tables import read_table

FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "over 3% of the characters are capitals A to Z",
    "D": "holds one of # $ % & * |",
    "E": "the text of a document with a smaller id",
}

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

ORDERS = ["".join(p) for p in permutations(FILTERS)]

# one struct for each order and step: what the filter there does to the documents of a cell
FOLD = f"""
flatten(transform(array({", ".join(f"'{o}'" for o in ORDERS)}), o -> aggregate(
    sequence(1, {len(FILTERS)}),
    named_struct('here', true, 'steps', cast(array() AS array<struct<
        filter_order: string, step: int, {", ".join(f"{c}: bigint" for c in COUNTS)}>>)),
    (s, i) -> named_struct(
        'here', s.here AND NOT contains(fails, substr(o, i, 1)),
        'steps', array_append(s.steps, named_struct(
            'filter_order', o,
            'step', i,
            'kept', if(s.here AND NOT contains(fails, substr(o, i, 1)), docs, 0L),
            'removed', if(s.here AND contains(fails, substr(o, i, 1)), docs, 0L),
            'redundant', if(NOT s.here AND contains(fails, substr(o, i, 1)), docs, 0L),
            'unique_fails', if(fails = substr(o, i, 1), docs, 0L),
            'good_lost', if(good AND s.here AND contains(fails, substr(o, i, 1)), docs, 0L),
            'toxic_lost', if(toxic AND s.here AND contains(fails, substr(o, i, 1)), docs, 0L)))),
    s -> s.steps)))
"""


def words_of(text: Column) -> Column:
    """The stretches without ASCII white space."""
    # one separator lets the split do without a regular expression
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def own_failures(text: Column, words: Column, marks: Column) -> Column:
    """The letters of the filters that a text fails by itself.

    ``marks`` holds the capitals and symbols of the text.
    """
    n = F.size(words)
    tests = {
        "A": n < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * n.cast("long"),
        "C": 100 * F.length(F.regexp_replace(marks, "[^A-Z]+", "")).cast("long") > 3 * F.length(text).cast("long"),
        "D": marks.rlike(r"[#$%&*|]"),
    }
    return F.concat(*[F.when(failed, name).otherwise("") for name, failed in tests.items()])


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, good, toxic, docs): documents counted by language, failed filters and labels.

    A text is told by its digest. Copies are counted before they meet, so that
    a text with very many of them is a few rows by then.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumns({"words": words_of(F.col("text")), "marks": F.regexp_replace("text", r"[^A-Z#$%&*|]+", "")})
    rows = rows.select("doc_id", "part", F.sha2("text", 256).alias("digest"), own_failures(F.col("text"), F.col("words"), F.col("marks")).alias("own"))
    rows = rows.groupBy("doc_id", "part", "digest", "own").agg(F.count("*").alias("docs"))
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = rows.join(flags, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    copies = marked.groupBy("digest", "part", "own", "good", "toxic").agg(
        F.sum("docs").alias("docs"),
        F.min("doc_id").alias("first"),
        F.min_by("docs", "doc_id").alias("at_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("docs")).otherwise(0)).alias("without_id"),
    )
    # at most one row for each language and label
    marked = copies.withColumn("smallest", F.min("first").over(Window.partitionBy("digest")))
    fresh = F.col("without_id") + F.when(F.col("first") == F.col("smallest"), F.col("at_first")).otherwise(0)
    cells = ((F.col("own"), fresh), (F.concat("own", F.lit("E")), F.col("docs") - fresh))
    split = marked.select(
        "part", "good", "toxic", F.inline(F.array(*[F.struct(f.alias("fails"), n.alias("docs")) for f, n in cells]))
    )
    return split.where("docs > 0").groupBy("part", "fails", "good", "toxic").agg(F.sum("docs").alias("docs"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per language.

    One row per ``part`` (language, null as an empty string), ``filter_order``
    and ``step``: documents kept after the step, removed by it, failing its
    filter but removed before, failing no other filter, and removed though
    labelled good or toxic. ``shapley`` is what the step's filter removes in
    all orders together.

    A null text counts as empty. Repeated rows count each. A document without
    an id is no copy of others, and no others are copies of it. Several labels
    of a document count as one that has all their marks. An empty table gives
    no rows.
    """
    steps = failure_cells(docs, labels).select("part", F.inline(F.expr(FOLD)))
    merged = steps.groupBy("part", "filter_order", "step").agg(*[F.sum(c).alias(c) for c in COUNTS])
    same_filter = Window.partitionBy("part", F.expr("substr(filter_order, step, 1)"))
    return merged.withColumn("shapley", F.sum("removed").over(same_filter))


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all ``documents``, with the marks of ``labels``."""
    docs = read_table(spark, tables, "documents", "doc_id", "text", "lang")
    return audit_filters(docs, read_table(spark, tables, "labels", "doc_id", "quality", "toxic"))
