"""Reference SQL (DuckDB dialect) for the user-table jobs, seed checks,
saved fit state and published centroid files.
"""

LATEST_USER_STATS_SQL = """
SELECT user_id, snapshot_date, reputation, views, up_votes, down_votes, questions, answers, comments,
    badges, created_at, last_access_at, display_name, location, about_me, loaded_at
FROM user_stats
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
"""

UNIQUE_ACTIONS_SQL = """
SELECT action_id, user_id, action_type, post_id, score, action_at, loaded_at
FROM user_actions
QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY loaded_at) = 1
"""

ACTIVITY_VECTORS_SQL = """
WITH u AS (
    SELECT DISTINCT action_id, user_id, lower(trim(action_type)) AS kind FROM user_actions
), c AS (
    SELECT * FROM u WHERE user_id IS NOT NULL
        AND kind IN ('up_vote', 'down_vote', 'question', 'answer', 'comment', 'edit', 'accept', 'badge')
)
SELECT user_id, [
    count(*) FILTER (WHERE kind = 'up_vote')::DOUBLE,
    count(*) FILTER (WHERE kind = 'down_vote')::DOUBLE,
    count(*) FILTER (WHERE kind = 'question')::DOUBLE,
    count(*) FILTER (WHERE kind = 'answer')::DOUBLE,
    count(*) FILTER (WHERE kind = 'comment')::DOUBLE,
    count(*) FILTER (WHERE kind = 'edit')::DOUBLE,
    count(*) FILTER (WHERE kind = 'accept')::DOUBLE,
    count(*) FILTER (WHERE kind = 'badge')::DOUBLE] AS features
FROM c GROUP BY user_id
"""

CURRENT_SEGMENTS_SQL = """
SELECT user_id, segment, run_id, assigned_at FROM user_segments
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY assigned_at DESC, run_id DESC) = 1
"""

SEED_SET_VERDICTS_SQL = """
WITH s AS (SELECT DISTINCT set_name, cluster_id, centroid FROM seed_sets),
per_set AS (
    SELECT set_name, count(*)::INTEGER AS k,
        list_sort(list_distinct(list(len(centroid)::INTEGER))) AS dims,
        bool_or(list_bool_or(list_transform(centroid, lambda x: x IS NULL))) AS has_null,
        bool_and(list_bool_and(list_transform(centroid, lambda x: coalesce(isfinite(x), false)))) AS all_finite,
        count(DISTINCT cluster_id) AS ids, min(cluster_id) AS lo, max(cluster_id) AS hi
    FROM s GROUP BY set_name
), dup AS (
    SELECT set_name, max(copies) > 1 AS has_duplicate FROM (
        SELECT set_name, centroid, count(*) AS copies FROM s
        WHERE NOT list_bool_or(list_transform(centroid, lambda x: x IS NULL))
        GROUP BY set_name, centroid) GROUP BY set_name
)
SELECT p.set_name, p.k, p.dims, p.has_null, coalesce(d.has_duplicate, false) AS has_duplicate,
    (p.ids = p.k AND p.lo = 0 AND p.hi = p.k - 1) AS ids_ok,
    (p.ids = p.k AND p.lo = 0 AND p.hi = p.k - 1) AND p.dims = [8] AND p.all_finite
        AND NOT coalesce(d.has_duplicate, false) AS valid
FROM per_set p LEFT JOIN dup d USING (set_name)
"""

LAST_COMPLETE_ITERATION_SQL = """
WITH r AS (SELECT DISTINCT run_id, iteration, cluster_id, centroid, cost FROM fit_checkpoints),
pc AS (SELECT run_id, iteration, cluster_id, count(*) AS variants FROM r GROUP BY ALL),
pi AS (SELECT run_id, iteration, count(*) AS clusters, max(variants) AS variants FROM pc GROUP BY ALL),
k AS (SELECT run_id, count(DISTINCT cluster_id) AS k FROM r GROUP BY run_id),
best AS (
    SELECT pi.run_id, max(pi.iteration) AS iteration FROM pi JOIN k USING (run_id)
    WHERE pi.clusters = k.k AND pi.variants = 1 GROUP BY pi.run_id
)
SELECT r.run_id, r.iteration, r.cluster_id, r.centroid, r.cost FROM r JOIN best USING (run_id, iteration)
"""

VALID_CENTROID_FILES_SQL = r"""
WITH parsed AS (
    SELECT file_name,
        regexp_full_match(value, '(-?[0-9]+),"\[(.*)\]"') AS shaped,
        TRY_CAST(regexp_extract(value, '^(-?[0-9]+),"\[(.*)\]"$', 1) AS INTEGER) AS cluster_id,
        list_transform(string_split(regexp_extract(value, '^(-?[0-9]+),"\[(.*)\]"$', 2), ','), lambda x: trim(x)) AS t
    FROM published_centroids
), judged AS (
    SELECT file_name, cluster_id,
        shaped AND cluster_id IS NOT NULL AND len(t) = 8
        AND list_bool_and(list_transform(t, lambda x:
            regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
        AND list_bool_and(list_transform(t, lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) AS ok,
        t
    FROM parsed
), pairs AS (
    SELECT DISTINCT file_name, cluster_id, list_transform(t, lambda x: CAST(x AS DOUBLE)) AS centroid
    FROM judged WHERE ok
), bad AS (
    SELECT file_name, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS bad_lines FROM judged GROUP BY file_name
), shape AS (
    SELECT file_name, count(*) AS pairs, count(DISTINCT cluster_id) AS ids, min(cluster_id) AS lo,
        max(cluster_id) AS hi
    FROM pairs GROUP BY file_name
), good AS (
    SELECT file_name, ids::INTEGER AS k FROM bad JOIN shape USING (file_name)
    WHERE bad_lines = 0 AND pairs = ids AND lo = 0 AND hi = ids - 1
)
SELECT p.file_name, p.cluster_id, p.centroid, g.k FROM pairs p JOIN good g USING (file_name)
"""
