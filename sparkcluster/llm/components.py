"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcluster.llm.storage import stored


def merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of ``i[n]`` and ``j[n]`` for every n, in place.

    ``label`` maps each item to the smallest item of its set, before and after.
    """
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = label[label]
            if np.array_equal(shorter, label):
                break
            label[:] = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has LONG columns ``a`` and ``b``; self links and repeats do no
    harm, rows with a null end are ignored. Returns (node, root) for every
    node that is not itself a root. Each round links every node's larger
    neighbours, then its smaller ones, to its smallest neighbour; a star
    around each root is what remains. A node with very many links is reduced
    by partial aggregation, and its join partition can be split.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "components",
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or state[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        seen = tuple(state)
        both = edges.select(F.explode(F.array(F.struct("hi", "lo"), F.struct(F.col("lo").alias("hi"), F.col("hi").alias("lo")))).alias("e")).select("e.*")
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        large = stored(large, "components")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi")
        edges = stored(
            small.select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
            .select("e.*")
            .where("hi <> lo")
            .distinct(),
            "components",
        )
