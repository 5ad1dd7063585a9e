"""Every job that has reference SQL must agree with it in DuckDB."""

import math
import os

import duckdb
import pytest

from sparkcluster.plans import checkpoints, export_lines, users
from sparkcluster.plans.oracles import ORACLE_SQL
from sparkcluster.operators import seeds as seed_checks
from sparkcluster.sources import centroid_files, lines

JOBS = {
    "scan_stat_lines": export_lines.scan_stat_lines,
    "drop_header_lines": export_lines.stat_lines_without_headers,
    "parse_stat_lines": lines.parse_stat_lines,
    "quarantine_invalid_lines": lines.quarantine_invalid_lines,
    "invalid_line_reasons": lines.invalid_line_reasons,
    "count_points": lines.count_points,
    "stat_file_summary": lines.stat_file_summary,
    "distinct_vector_count": export_lines.distinct_vector_count,
    "duplicate_vector_counts": export_lines.duplicate_vector_counts,
    "feature_ranges": export_lines.feature_ranges,
    "centroid_distances": export_lines.centroid_distances,
    "assign_nearest": export_lines.assign_nearest,
    "label_points": export_lines.label_points,
    "cluster_sizes": export_lines.cluster_sizes,
    "cluster_sse": export_lines.cluster_sse,
    "cluster_vector_sums": export_lines.cluster_vector_sums,
    "cluster_totals": export_lines.cluster_totals,
    "mean_cost": export_lines.mean_cost,
    "update_centroids": export_lines.update_centroids,
    "points_beyond_ceiling": export_lines.points_beyond_ceiling,
    "ambiguous_assignments": export_lines.ambiguous_assignments,
    "cluster_outliers": export_lines.cluster_outliers,
    "latest_user_stats": users.latest_user_stats,
    "dedupe_user_actions": users.dedupe_user_actions,
    "user_activity_features": users.user_activity_features,
    "current_user_segments": users.current_user_segments,
    "validate_seed_sets": seed_checks.validate_named_seed_sets,
    "last_complete_checkpoint": checkpoints.last_complete_checkpoint,
    "parse_published_centroids": centroid_files.parse_published_centroids,
}

TABLES = (
    "stat_lines",
    "seed_sets",
    "user_stats",
    "user_actions",
    "user_segments",
    "fit_checkpoints",
    "published_centroids",
)


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return _norm(list(v))
    return ("v", v)


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    if a[0] == "f" or b[0] == "f":
        return _close(("f", float(a[1]) if a[1] is not None else None), ("f", float(b[1]) if b[1] is not None else None))
    return a == b


def _key(row):
    return tuple(repr(x) for x in row)


def _rows_match(left, right):
    if len(left) != len(right):
        return False
    ls = sorted((_norm(list(r)) for r in left), key=_key)
    rs = sorted((_norm(list(r)) for r in right), key=_key)
    return all(_close(a, b) for a, b in zip(ls, rs))


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf01, duck, name):
    got = JOBS[name](spark, sf01).collect()
    want = duck.execute(ORACLE_SQL[name]).fetchall()
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert _rows_match(got, want), f"{name}: values differ"
