"""Distributed k-means clustering of numeric tables on Spark.

The package reads dirty delimited exports and other tables, prepares point
sets, assigns points to their nearest centroids, fits k-means by Lloyd's
iterations and writes labels, centroids and cost history, all as DataFrame
jobs.

* ``sparkcluster.sources``: readers, line ingest and validation, sinks.
* ``sparkcluster.functions``: column expressions for vectors and numbers.
* ``sparkcluster.operators``: assignment, cluster statistics, sampling,
  seeding and the fit loop.
* ``sparkcluster.plans``: named jobs over the project's tables.
* ``sparkcluster.streaming``: incremental and streaming ingest and scoring.
"""

from sparkcluster.operators.fit import FitResult, PointSet, kmeans_fit

__all__ = ["FitResult", "PointSet", "kmeans_fit"]
