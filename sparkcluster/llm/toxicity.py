"""Toxic documents and the sentences that make them so, learnt from document labels.

Labels exist for documents only, while offence sits in single sentences: a
document is a bag of sentences, toxic if any of them is. A sentence's score is
``1 - exp(-h)``, where ``h`` sums the weights of its words, and the noisy-or of
the sentence scores, ``1 - prod(1 - p)``, is the document's. Weights are never
negative, so fitting the documents' labels by expectation maximisation settles
on the few words, or beginnings of words, that explain the toxic ones and are
absent from the others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.llm.storage import stored
from sparkcluster.sources.tables import read_table

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+")

TRAINING_ROWS = 8000
"""Most labelled documents a model is fitted on: a uniform sample by a hash of doc_id."""

THRESHOLD = 0.3
STEPS = 300
CLEAN_PRIOR = 1.0
"""How many unseen clean occurrences each word is assumed to have."""

LEAST_WEIGHT = 0.05
LEAST_DOCUMENTS = 3
"""Toxic documents that a word must occur in to be weighted."""

STEM = 4
"""Letters of a longer word that count as a feature of their own, so that inflected forms share a weight."""

RESULT = "doc_id long, score double, worst_start long, worst_end long, worst_score double"


def features(text: str) -> list[str]:
    """The words of a text in lower case, and the marked beginnings of the longer ones."""
    words = WORD.findall(text.lower())
    return words + [w[:STEM] + "*" for w in words if len(w) > STEM]


class ToxicityModel:
    """Word weights, and the score of a text without any weighted word."""

    def __init__(self, weights: dict[str, float], base: float):
        self.weights, self.words, self.base = weights, frozenset(weights), base

    @staticmethod
    def fit(toxic: list[dict[str, int]], clean: dict[str, int], n_clean: int) -> ToxicityModel:
        """Fit on the word counts of each toxic document, and those of ``n_clean`` others together.

        ``clean`` names all words that may be weighted.
        """
        if not toxic:
            return ToxicityModel({}, 0.0)
        words = sorted(clean)
        index = {w: i for i, w in enumerate(words)}
        # item 0 stands for what no word explains; every document has it once
        doc = np.concatenate([np.full(len(c) + 1, d) for d, c in enumerate(toxic)])
        item = np.concatenate([[0, *(index[w] + 1 for w in c)] for c in toxic])
        times = np.concatenate([[1, *c.values()] for c in toxic]).astype(float)
        absent = np.array([n_clean, *(clean[w] for w in words)]) + CLEAN_PRIOR
        weight = np.full(len(absent), 0.1)
        for _ in range(STEPS):
            hazard = np.maximum(np.bincount(doc, times * weight[item]), 1e-9)
            slope = 1 / hazard - 1 / np.expm1(np.minimum(hazard, 500))
            gain = np.bincount(item, times / hazard[doc], len(weight))
            weight *= gain / (absent + np.bincount(item, times * slope[doc], len(weight)))
        kept = {w: float(x) for w, x in zip(words, weight[1:], strict=True) if x >= LEAST_WEIGHT}
        return ToxicityModel(kept, float(weight[0]))

    def score(self, text: str) -> tuple[float, int | None, int | None, float | None]:
        """The document's score, and the span and score of its worst sentence, if any offends."""
        hazard, worst = self.base, (0.0, None, None)
        if not self.words.isdisjoint(features(text)):
            for s in SENTENCE.finditer(text):
                h = sum(self.weights.get(w, 0.0) for w in features(s[0]))
                hazard += h
                if h > worst[0]:
                    worst = (h, *s.span())
        return -math.expm1(-hazard), worst[1], worst[2], -math.expm1(-worst[0]) if worst[0] else None


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on the whole texts of at most ``rows`` labelled documents.

    ``labels`` has (doc_id, toxic); rows with a null in either are ignored, and
    a document labelled more than once is toxic if any label says so.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    texts = stored(texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("text", "toxic"), "toxicity_sample")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within: Counter[str] = Counter()
        clean: Counter[str] = Counter()
        for batch in batches:
            for text, toxic in zip(*batch.to_pydict().values(), strict=True):
                if toxic:
                    within.update(set(features(text)))
                else:
                    clean.update(features(text))
        words = list(within | clean)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in (within, clean))], ["word", "toxic", "clean"])

    counts = texts.mapInArrow(totals, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    clean = {r.word: r.clean for r in counts.where(F.col("toxic") >= LEAST_DOCUMENTS).collect()}

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [Counter(w for w in features(t) if w in clean) for t in batch.column(0).to_pylist()]
            columns = [pa.array([list(c) for c in own], pa.list_(pa.string())), pa.array([list(c.values()) for c in own], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["words", "times"])

    toxic = texts.where("toxic = 1").select("text").mapInArrow(chosen, "words array<string>, times array<int>").toLocalIterator()
    return ToxicityModel.fit([dict(zip(r.words, r.times, strict=True)) for r in toxic], clean, texts.where("toxic = 0").count())


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row's whole text; a null text counts as empty.

    ``worst_start`` and ``worst_end`` give the most offensive sentence in code
    points; they and its score are null where no sentence offends.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(model.score(t.as_py() or "") for t in batch.column(1)), strict=True)) or [[]] * 4
            kinds = (pa.float64(), pa.int64(), pa.int64(), pa.float64())
            columns = [pa.array(c, k) for c, k in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "score", "worst_start", "worst_end", "worst_score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scored, RESULT)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores at or above ``threshold``."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t.as_py() or "")[0] < threshold for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def held_out() -> Column:
    """Whether a document is kept from training, to measure a model on: a quarter of them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every row of ``documents``, by a model of the rows not held out."""
    docs = read_table(spark, tables, "documents", "doc_id", "text")
    labels = read_table(spark, tables, "labels", "doc_id", "toxic")
    scores = score_documents(docs, train(docs, labels.where(~held_out())))
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "worst_start",
        "worst_end",
        "worst_score",
    )
