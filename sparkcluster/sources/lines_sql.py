"""Reference SQL (DuckDB dialect) for the export-line jobs.

These statements restate the line rules independently of the Spark code, over
tables registered under their own names (``stat_lines``, ``seed_sets``). The
tests run them in DuckDB and compare with the Spark results.
"""

# Header rule, split, trim (spaces and tabs), plain-decimal and finiteness
# rules, and the first reason that applies to each non-header line.
JUDGED_LINES_CTE = r"""
WITH nh AS (
    SELECT line_id, file_name, line_no, value, arrived_at, string_split(value, ',') AS parts
    FROM stat_lines
    WHERE NOT starts_with(value, 'reputation')
), fields AS (
    SELECT *, list_transform(parts, lambda x: trim(x, ' ' || chr(9))) AS t FROM nh
), judged AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(value, '[ \t]*') THEN 'empty'
            WHEN len(parts) <> 8 THEN 'field_count'
            WHEN NOT list_bool_and(list_transform(t, lambda x:
                regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'not_a_number'
            WHEN NOT list_bool_and(list_transform(t, lambda x:
                coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) THEN 'not_finite'
        END AS reason
    FROM fields
), points AS (
    SELECT line_id AS point_id, list_transform(t, lambda x: CAST(x AS DOUBLE)) AS features
    FROM judged WHERE reason IS NULL
)
"""

SCAN_STAT_LINES_SQL = "SELECT line_id, file_name, line_no, value FROM stat_lines"

LINES_WITHOUT_HEADERS_SQL = (
    "SELECT line_id, file_name, line_no, value FROM stat_lines WHERE NOT starts_with(value, 'reputation')"
)

VALID_POINTS_SQL = JUDGED_LINES_CTE + "SELECT point_id, features FROM points"

INVALID_LINES_SQL = (
    JUDGED_LINES_CTE + "SELECT line_id, file_name, line_no, value, reason FROM judged WHERE reason IS NOT NULL"
)

INVALID_LINES_BY_REASON_SQL = (
    JUDGED_LINES_CTE
    + "SELECT reason, count(*) AS lines FROM judged WHERE reason IS NOT NULL GROUP BY reason"
)

VALID_POINT_COUNT_SQL = JUDGED_LINES_CTE + "SELECT count(*) AS points FROM points"

FILE_LINE_SUMMARY_SQL = (
    JUDGED_LINES_CTE
    + r"""
, per_file AS (
    SELECT file_name, count(*) AS lines,
        count(*) FILTER (WHERE starts_with(value, 'reputation')) AS header_lines,
        min(arrived_at) AS arrived_at
    FROM stat_lines GROUP BY file_name
), valid AS (
    SELECT file_name, count(*) AS valid_lines,
        count(DISTINCT list_transform(t, lambda x: CAST(x AS DOUBLE))) AS distinct_vectors
    FROM judged WHERE reason IS NULL GROUP BY file_name
)
SELECT p.file_name, p.lines, p.header_lines,
    coalesce(v.valid_lines, 0) AS valid_lines,
    p.lines - p.header_lines - coalesce(v.valid_lines, 0) AS invalid_lines,
    coalesce(v.distinct_vectors, 0) AS distinct_vectors,
    p.arrived_at
FROM per_file p LEFT JOIN valid v USING (file_name)
"""
)

DISTINCT_VECTOR_COUNT_SQL = (
    JUDGED_LINES_CTE + "SELECT count(*) AS points, count(DISTINCT features) AS distinct_vectors FROM points"
)

MOST_REPEATED_VECTORS_SQL = (
    JUDGED_LINES_CTE
    + """
, per_vector AS (SELECT features, count(*) AS points FROM points GROUP BY features)
SELECT features, points, points / (SELECT count(*) FROM points)::DOUBLE AS share
FROM per_vector WHERE points >= 2
ORDER BY points DESC, features ASC
LIMIT 20
"""
)

FEATURE_RANGES_SQL = (
    JUDGED_LINES_CTE
    + """
, names AS (
    SELECT * FROM (VALUES (0, 'reputation'), (1, 'views'), (2, 'up_votes'), (3, 'down_votes'),
        (4, 'questions'), (5, 'answers'), (6, 'comments'), (7, 'badges')) AS v(dim, name)
), cells AS (
    SELECT n.dim, n.name, p.features[n.dim + 1] AS x FROM points p CROSS JOIN names n
)
SELECT dim::INTEGER AS dim, name, min(x) AS min, max(x) AS max, avg(x) AS mean,
    stddev_pop(x) AS stddev, avg(CASE WHEN x = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS zero_share
FROM cells GROUP BY dim, name
"""
)

# Squared distance of every valid point to every k3_base seed, summed over the
# eight dimensions in order, and the nearest seed (lowest id on a tie).
SEED_DISTANCES_CTE = (
    JUDGED_LINES_CTE
    + """
, seeds AS (
    SELECT DISTINCT cluster_id, centroid FROM seed_sets WHERE set_name = 'k3_base'
), dists AS (
    SELECT p.point_id, p.features, s.cluster_id,
        (p.features[1] - s.centroid[1]) * (p.features[1] - s.centroid[1])
        + (p.features[2] - s.centroid[2]) * (p.features[2] - s.centroid[2])
        + (p.features[3] - s.centroid[3]) * (p.features[3] - s.centroid[3])
        + (p.features[4] - s.centroid[4]) * (p.features[4] - s.centroid[4])
        + (p.features[5] - s.centroid[5]) * (p.features[5] - s.centroid[5])
        + (p.features[6] - s.centroid[6]) * (p.features[6] - s.centroid[6])
        + (p.features[7] - s.centroid[7]) * (p.features[7] - s.centroid[7])
        + (p.features[8] - s.centroid[8]) * (p.features[8] - s.centroid[8]) AS sq_dist
    FROM points p CROSS JOIN seeds s
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY sq_dist, cluster_id) AS r FROM dists
), nearest AS (
    SELECT point_id, features, cluster_id, sq_dist FROM ranked WHERE r = 1
)
"""
)

SEED_DISTANCES_SQL = SEED_DISTANCES_CTE + "SELECT point_id, cluster_id, sq_dist FROM dists"

NEAREST_SEED_SQL = SEED_DISTANCES_CTE + "SELECT point_id, cluster_id, sq_dist FROM nearest"

LABELLED_POINTS_SQL = SEED_DISTANCES_CTE + "SELECT point_id, cluster_id, features FROM nearest"

CLUSTER_SIZES_SQL = SEED_DISTANCES_CTE + "SELECT cluster_id, count(*) AS n FROM nearest GROUP BY cluster_id"

CLUSTER_SSE_SQL = SEED_DISTANCES_CTE + "SELECT cluster_id, sum(sq_dist) AS sse FROM nearest GROUP BY cluster_id"

_VECTOR_SUM = ", ".join(f"sum(features[{i}])" for i in range(1, 9))

CLUSTER_VECTOR_SUMS_SQL = (
    SEED_DISTANCES_CTE + f"SELECT cluster_id, [{_VECTOR_SUM}] AS vector_sum FROM nearest GROUP BY cluster_id"
)

CLUSTER_TOTALS_SQL = (
    SEED_DISTANCES_CTE
    + f"SELECT cluster_id, [{_VECTOR_SUM}] AS vector_sum, count(*) AS n FROM nearest GROUP BY cluster_id"
)

MEAN_COST_SQL = SEED_DISTANCES_CTE + "SELECT count(*) AS points, avg(sq_dist) AS cost FROM nearest"

UPDATED_CENTROIDS_SQL = (
    SEED_DISTANCES_CTE
    + f"""
, totals AS (
    SELECT cluster_id, count(*) AS n, [{_VECTOR_SUM}] AS vector_sum FROM nearest GROUP BY cluster_id
)
SELECT s.cluster_id,
    CASE WHEN t.n > 0 THEN list_transform(t.vector_sum, lambda x: x / t.n) ELSE s.centroid END AS centroid,
    coalesce(t.n, 0) AS n
FROM seeds s LEFT JOIN totals t USING (cluster_id)
"""
)

BEYOND_CEILING_SQL = (
    SEED_DISTANCES_CTE
    + "SELECT point_id, sq_dist AS min_sq_dist, cluster_id AS nearest FROM nearest WHERE sq_dist >= 1e11"
)

RUNNER_UP_SQL = (
    SEED_DISTANCES_CTE
    + """
, second AS (SELECT point_id, cluster_id AS runner_up, sq_dist AS d2 FROM ranked WHERE r = 2)
SELECT n.point_id, n.cluster_id, s.runner_up, n.sq_dist AS d1, s.d2, s.d2 - n.sq_dist AS margin,
    (s.d2 - n.sq_dist) <= 1e-9 * greatest(s.d2, 1.0) AS ambiguous
FROM nearest n JOIN second s USING (point_id)
"""
)

FARTHEST_PER_CLUSTER_SQL = (
    SEED_DISTANCES_CTE
    + """
, ranked_out AS (
    SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY sq_dist DESC, point_id) AS rank,
        point_id, sq_dist, features
    FROM nearest
)
SELECT cluster_id, rank::INTEGER AS rank, point_id, sq_dist, features FROM ranked_out WHERE rank <= 10
"""
)
