"""DuckDB SQL equivalents of the queries in `queries.models`."""

from fleetlens.queries.snapshot_sql import (
    IS_ACTIVE,
    LAST_30_DAYS,
    NOW,
    WITH,
    complete_samples_cte,
    scale_expr,
)

FIT_SCALERS = f"""{WITH} {complete_samples_cte(LAST_30_DAYS)}
SELECT hostname, feature_set, feature,
       (row_number() OVER (PARTITION BY hostname, feature_set ORDER BY place) - 1)::INT AS position,
       count(*) AS n, avg(value) AS mean, {scale_expr()} AS scale, min(value) = max(value) AS is_constant
FROM six_sets GROUP BY hostname, feature_set, feature, place
"""

SCALERS_BY_RUN = f"""{WITH},
runs AS (
    SELECT run FROM generate_series(TIMESTAMP '2025-02-09', '2025-03-12', INTERVAL 1 DAY) days(run)
    WHERE dayname(run) IN ('Sunday', 'Wednesday')),
seen AS (
    SELECT * FROM cells JOIN runs ON ts >= run - INTERVAL 30 DAY AND ts < run
    QUALIFY count(*) OVER (PARTITION BY run, doc_id)
            = count(DISTINCT feature) OVER (PARTITION BY run, hostname, metricset))
SELECT run::DATE AS run_day, hostname, feature, count(*) AS n, avg(value) AS mean,
       {scale_expr()} AS scale
FROM seen GROUP BY ALL
"""

CLIPPED_SCALERS = f"""{WITH},
kept(hostname, feature, value, cuts) AS (
    SELECT hostname, feature, value, 0 FROM cells WHERE {LAST_30_DAYS}
    UNION ALL
    SELECT hostname, feature, value, cuts + 1 FROM kept WHERE cuts < 10
    WINDOW metric AS (PARTITION BY hostname, feature)
    QUALIFY min(value) OVER metric = max(value) OVER metric
         OR abs(value - avg(value) OVER metric) <= 3.000001 * stddev_pop(value) OVER metric)
SELECT hostname, feature, max(n) AS n, min(n) AS n_kept, (count(DISTINCT n) - 1)::INT AS n_rounds,
       max_by(mean, cuts) AS mean, max_by(scale, cuts) AS scale
FROM (SELECT hostname, feature, cuts, count(*) AS n, avg(value) AS mean, {scale_expr()} AS scale
      FROM kept GROUP BY ALL)
GROUP BY hostname, feature
"""

HOST_PROFILES = f"""{WITH},
means AS (
    SELECT hostname, place, if(min(value) = max(value), min(value), avg(value)) AS mean
    FROM cells WHERE {IS_ACTIVE} AND {LAST_30_DAYS} GROUP BY ALL)
SELECT hostname, place,
       if(min(mean) OVER fleet = max(mean) OVER fleet, 0,
          (mean - avg(mean) OVER fleet) / stddev_pop(mean) OVER fleet) AS z
FROM active LEFT JOIN means USING (hostname) WINDOW fleet AS (PARTITION BY place)
"""

UPSERT_MODELS = f"""{WITH}
SELECT hostname, feature_set, m.trained_at, p.trained_at AS previous_trained_at, m.feature_names,
       m.means, m.scales, m.score_offset, len(m.trees)::INT AS n_trees,
       list_sum([len(tree.n_rows) FOR tree IN m.trees])::BIGINT AS n_nodes
FROM latest m LEFT JOIN (FROM versions WHERE age = 2) p USING (hostname, feature_set)
"""

RETIRE_MODELS = f"""{WITH}
SELECT v.hostname, v.feature_set, v.trained_at, later.trained_at AS superseded_at,
       list_sum([len(t.feature) FOR t IN v.trees])::BIGINT AS n_nodes_before,
       if(superseded_at <= {NOW}, 0, n_nodes_before) AS n_nodes_after
FROM versions v LEFT JOIN versions later
ON later.hostname = v.hostname AND later.feature_set = v.feature_set AND later.age = v.age - 1
"""

MODEL_COVERAGE = f"""{WITH}
SELECT hostname, feature_set, trained_at, (DATE '2025-03-12' - trained_at::DATE)::INT AS age_days,
       CASE WHEN NOT {IS_ACTIVE} THEN 'orphan' WHEN trained_at IS NULL THEN 'missing'
            WHEN trained_at < TIMESTAMP '2025-03-09' THEN 'stale' ELSE 'fresh' END AS status
FROM (SELECT hostname, unnest((SELECT list(feature_set) FROM sets)) AS feature_set FROM active)
FULL JOIN latest USING (hostname, feature_set)
"""

_MODEL_FEATURES_CTE = """,
model_features AS (
    SELECT hostname, feature_set, trained_at, unnest(range(len(means))) AS split,
           unnest(feature_names) AS feature, unnest(means) AS mean, unnest(scales) AS scale
    FROM latest)"""

FOREST_FEATURE_USAGE = f"""{WITH} {_MODEL_FEATURES_CTE},
nodes AS MATERIALIZED (
    SELECT hostname, feature_set, tree, unnest(range(len(t.feature))) AS node,
           unnest(t.feature) AS split, unnest(t.threshold) AS threshold,
           unnest(t.left_child) AS left_child, unnest(t.right_child) AS right_child
    FROM (SELECT hostname, feature_set, unnest(range(len(trees))) AS tree, unnest(trees) AS t
          FROM latest)),
depths(hostname, feature_set, tree, node, depth) AS (
    SELECT hostname, feature_set, tree, node, 0 FROM nodes WHERE node = 0
    UNION ALL
    SELECT hostname, feature_set, tree, unnest([left_child, right_child]), depth + 1
    FROM depths JOIN nodes USING (hostname, feature_set, tree, node) WHERE split >= 0)
SELECT hostname, feature_set, feature, count(node) AS n_splits,
       count(*) FILTER (depth = 0) AS n_root_splits, avg(depth) AS mean_depth,
       min(threshold * scale + mean) AS lowest_cut, max(threshold * scale + mean) AS highest_cut
FROM model_features
LEFT JOIN (FROM nodes JOIN depths USING (hostname, feature_set, tree, node))
USING (hostname, feature_set, split)
GROUP BY ALL
"""

FEATURE_DRIFT = f"""{WITH} {_MODEL_FEATURES_CTE}
SELECT hostname, feature, feature_set, count(z) AS n, count(*) FILTER (abs(z) > 3) AS n_beyond_3,
       avg(z) AS mean_z, sqrt(avg(z * z)) AS rms_z
FROM (SELECT m.*, (value - mean) / scale AS z FROM model_features m LEFT JOIN cells c
      ON c.hostname = m.hostname AND c.feature = m.feature AND c.ts >= m.trained_at)
WHERE feature_set != 'ALL' GROUP BY ALL
"""
