"""The clustering job from its real source: a folder of delimited text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from sparkcluster.operators.fit import FitResult, PointSet
from sparkcluster.plans.segments import EPSILON, MAX_ITER
from sparkcluster.sources import sinks
from sparkcluster.sources.lines import STAT_DIM, parse_lines_strict, scan_lines


def segment_text_folder(
    spark: SparkSession, folder: str, init: Sequence[Sequence[float]], out_dir: str, run_id: str | None = None
) -> tuple[FitResult, str]:
    """Cluster the lines of all text files in ``folder``; write the run under ``out_dir``.

    Header lines are dropped wherever they stand. Any other line that isn't a
    point fails the job with the name of its file. All lines are read and
    checked before the run folder is made, so a failed job leaves none.
    Returns the fit and the run folder: assignments in the order of clusters,
    centroids, and the cost of each iteration.
    """
    run_id = run_id or sinks.run_stamp()
    sinks.refuse_existing(spark, out_dir, run_id)
    points = parse_lines_strict(scan_lines(spark, folder)).select("features")
    result = PointSet(points, STAT_DIM).fit(init, EPSILON, MAX_ITER)
    run_dir = sinks.claim_run(spark, out_dir, run_id)
    sinks.write_assignments(result.assignments().select("cluster_id", "features"), run_dir)
    sinks.write_centroids(result.centroids_df(), run_dir)
    sinks.write_cost_history(result.history_df(), run_dir)
    return result.release(), run_dir
