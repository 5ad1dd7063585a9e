"""Prepares a corpus of documents for training, in stages that each read the last one's output.

Toxic documents go, one of each group of near copies stays, secrets are taken
out of the texts, sources are mixed to their target weights, and the mix is
written as pieces of a vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkcluster.llm import mixing, pieces, secrets, simhash, toxicity
from sparkcluster.llm.storage import stored
from sparkcluster.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic")
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return simhash.one_per_group(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced in their texts."""
    return secrets.redact(docs, secrets.train(secrets.labelled_findings(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for them."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return pieces.sampled_pieces(docs, pieces.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
