"""Vector tables as the searches take them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, v): the vectors without null or non-finite components, as doubles.

    Null and empty vectors and rows without an id take no part. A row that
    repeats both id and vector counts once.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & finite).distinct()
