"""Reference SQL statements by job name, for checking the Spark jobs in DuckDB."""

from sparkcluster.plans import users_sql as U
from sparkcluster.sources import lines_sql as L

ORACLE_SQL: dict[str, str] = {
    "scan_stat_lines": L.SCAN_STAT_LINES_SQL,
    "drop_header_lines": L.LINES_WITHOUT_HEADERS_SQL,
    "parse_stat_lines": L.VALID_POINTS_SQL,
    "quarantine_invalid_lines": L.INVALID_LINES_SQL,
    "invalid_line_reasons": L.INVALID_LINES_BY_REASON_SQL,
    "count_points": L.VALID_POINT_COUNT_SQL,
    "stat_file_summary": L.FILE_LINE_SUMMARY_SQL,
    "distinct_vector_count": L.DISTINCT_VECTOR_COUNT_SQL,
    "duplicate_vector_counts": L.MOST_REPEATED_VECTORS_SQL,
    "feature_ranges": L.FEATURE_RANGES_SQL,
    "centroid_distances": L.SEED_DISTANCES_SQL,
    "assign_nearest": L.NEAREST_SEED_SQL,
    "label_points": L.LABELLED_POINTS_SQL,
    "cluster_sizes": L.CLUSTER_SIZES_SQL,
    "cluster_sse": L.CLUSTER_SSE_SQL,
    "cluster_vector_sums": L.CLUSTER_VECTOR_SUMS_SQL,
    "cluster_totals": L.CLUSTER_TOTALS_SQL,
    "mean_cost": L.MEAN_COST_SQL,
    "update_centroids": L.UPDATED_CENTROIDS_SQL,
    "points_beyond_ceiling": L.BEYOND_CEILING_SQL,
    "ambiguous_assignments": L.RUNNER_UP_SQL,
    "cluster_outliers": L.FARTHEST_PER_CLUSTER_SQL,
    "latest_user_stats": U.LATEST_USER_STATS_SQL,
    "dedupe_user_actions": U.UNIQUE_ACTIONS_SQL,
    "user_activity_features": U.ACTIVITY_VECTORS_SQL,
    "current_user_segments": U.CURRENT_SEGMENTS_SQL,
    "validate_seed_sets": U.SEED_SET_VERDICTS_SQL,
    "last_complete_checkpoint": U.LAST_COMPLETE_ITERATION_SQL,
    "parse_published_centroids": U.VALID_CENTROID_FILES_SQL,
}
