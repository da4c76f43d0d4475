"""DuckDB reference SQL for the `queries.training` results unaffected by forest randomness."""

from fleetlens.queries.snapshot_sql import (
    CONTAMINATION,
    IS_ACTIVE,
    LAST_30_DAYS,
    WITH,
    complete_samples_cte,
    scale_expr,
    aligned_samples_cte,
)

_ACTIVE_SERIES_CTE = complete_samples_cte(f"{IS_ACTIVE} AND {LAST_30_DAYS}")

TRAINED_SCALERS = f"""{WITH} {_ACTIVE_SERIES_CTE}
SELECT hostname, feature_set, list(feature ORDER BY place) AS feature_names,
       list(mean ORDER BY place) AS means, list(scale ORDER BY place) AS scales,
       max(n) AS n_train, 100 AS n_trees, least(max(n), 256)::INT AS sample_size,
       {CONTAMINATION} AS contamination
FROM (SELECT hostname, feature_set, place, feature, count(*) AS n, avg(value) AS mean,
             {scale_expr()} AS scale
      FROM six_sets GROUP BY ALL)
GROUP BY hostname, feature_set
"""

TRAINING_REPORT = f"""{WITH} {_ACTIVE_SERIES_CTE},
recent AS (
    SELECT * FROM docs WHERE {LAST_30_DAYS} AND metricset IN (SELECT metricset FROM features)),
received AS (
    SELECT hostname, metricset AS feature_set FROM recent
    UNION ALL
    SELECT hostname, 'ALL' FROM recent
    GROUP BY hostname, date_trunc('minute', ts) HAVING count(DISTINCT metricset) = 5),
reported AS (
    SELECT DISTINCT hostname, metricset, feature, unnest([metricset, 'ALL']) AS feature_set
    FROM cells WHERE {LAST_30_DAYS})
SELECT hostname, feature_set, coalesce(r.n, 0) AS n_rows, coalesce(f.n, 0)::INT AS n_features,
       coalesce(s.n, 0) AS n_samples,
       CASE WHEN n_rows = 0 THEN 'no_data'
            WHEN n_features = 0 OR feature_set = 'ALL' AND n_sets < 5 THEN 'no_features'
            WHEN n_samples = 0 THEN 'no_complete_sample' ELSE 'ok' END AS outcome
FROM (SELECT hostname, unnest((SELECT list(feature_set) FROM sets)) AS feature_set FROM active)
LEFT JOIN (SELECT *, count(*) AS n FROM received GROUP BY ALL) r USING (hostname, feature_set)
LEFT JOIN (SELECT hostname, feature_set, count(*) AS n, count(DISTINCT metricset) AS n_sets
           FROM reported GROUP BY ALL) f USING (hostname, feature_set)
LEFT JOIN (SELECT hostname, feature_set, count(DISTINCT sample_id) AS n
           FROM six_sets GROUP BY ALL) s USING (hostname, feature_set)
"""

RESUMED_ACTIONS = f"""{WITH} {_ACTIVE_SERIES_CTE}
SELECT hostname, feature_set,
       CASE WHEN m.trained_at >= TIMESTAMP '2025-03-09' THEN 'done'
            WHEN n > 0 THEN 'trained' ELSE 'kept' END AS action,
       if(action = 'trained', TIMESTAMP '2025-03-12 00:03:30', m.trained_at) AS trained_at,
       if(action = 'trained', least(n, 256), m.sample_size) AS sample_size,
       if(action = 'trained', 100, len(trees)) AS n_trees
FROM (SELECT hostname, feature_set, count(DISTINCT sample_id) AS n FROM six_sets GROUP BY ALL)
FULL JOIN latest m USING (hostname, feature_set)
"""

RECENT_SAMPLE_VECTORS = f"""{WITH} {complete_samples_cte(LAST_30_DAYS)}
SELECT hostname, feature_set, sample_id, date_trunc('minute', ts) AS minute,
       {IS_ACTIVE} AS is_active, list(place ORDER BY place) AS places,
       list(value ORDER BY place) AS features
FROM six_sets GROUP BY hostname, feature_set, sample_id, ts
"""

_WITH_BACKTEST = f"""{WITH},
runs(run, next_run) AS (VALUES
    (DATE '2025-02-26', DATE '2025-03-02'), (DATE '2025-03-02', DATE '2025-03-05'),
    (DATE '2025-03-05', DATE '2025-03-09'), (DATE '2025-03-09', DATE '2025-03-12')),
seen AS (
    SELECT run, hostname, metricset, doc_id, ts < run AS is_past,
           list(feature ORDER BY place) AS reported, list(value ORDER BY place) AS readings
    FROM cells JOIN runs ON ts >= run - INTERVAL 30 DAY AND ts < next_run
    WHERE {IS_ACTIVE} GROUP BY run, hostname, metricset, ts, doc_id),
needs AS (
    SELECT run, hostname, metricset, list_distinct(flatten(list(reported))) AS needed
    FROM seen WHERE is_past GROUP BY ALL)"""

BACKTEST_VECTORS = f"""{_WITH_BACKTEST}
SELECT run AS run_day, hostname, metricset, doc_id, is_past,
       [readings[list_position(reported, name)] FOR name IN list_sort(needed)] AS features
FROM seen JOIN needs USING (run, hostname, metricset) WHERE list_has_all(reported, needed)
"""

BACKTEST_COUNTS = f"""{_WITH_BACKTEST}
SELECT run AS run_day, hostname, metricset, count(*) FILTER (is_past) AS n_train,
       count(*) FILTER (NOT is_past) AS n_scored
FROM seen JOIN needs USING (run, hostname, metricset)
WHERE list_has_all(reported, needed) GROUP BY ALL HAVING n_train > 0
"""

_IN_TRAINING_WINDOW = "ts >= TIMESTAMP '2025-02-07' AND ts < TIMESTAMP '2025-03-09'"

HELD_OUT_VECTORS = f"""{WITH} {complete_samples_cte(f"{IS_ACTIVE} AND {_IN_TRAINING_WINDOW}")},
needs AS (
    SELECT hostname, feature_set, list(DISTINCT feature) AS needed FROM six_sets GROUP BY ALL),
scorable AS (
    SELECT c.* FROM cells c JOIN needs n ON n.hostname = c.hostname AND feature_set = metricset
    WHERE ts >= TIMESTAMP '2025-03-09'
    QUALIFY list_has_all(list(feature) OVER (PARTITION BY doc_id), needed))
{aligned_samples_cte("later", "scorable")}
SELECT hostname, feature_set, sample_id, is_past, list(value ORDER BY place) AS features
FROM (SELECT *, true AS is_past FROM six_sets UNION ALL SELECT *, false FROM later)
JOIN needs USING (hostname, feature_set)
WHERE list_contains(needed, feature) GROUP BY ALL
"""

SCHEDULED_RETENTION = f"""{WITH},
runs(run_no, run_start) AS (
    VALUES (1, TIMESTAMP '2025-03-05'), (2, TIMESTAMP '2025-03-09'), (3, TIMESTAMP '2025-03-12')),
handed(store, hostname, time, next_time) AS (
    SELECT 'main', hostname, datetime, NULL::TIMESTAMP FROM main UNION ALL
    SELECT 'mirror', hostname, datetime, NULL FROM mirror UNION ALL
    SELECT 'scores', hostname, run_day::TIMESTAMP, NULL FROM stored UNION ALL
    SELECT 'models', hostname, trained_at,
           lead(trained_at) OVER (PARTITION BY hostname, feature_set ORDER BY trained_at)
    FROM versions),
lives AS (
    SELECT *, (SELECT 1 + count(*) FROM runs WHERE run_no < 3 AND run_start <= time) AS added_in,
           (SELECT min(run_no) FROM runs WHERE if(
               store = 'models',
               next_time < run_start OR run_no = 3 AND next_time IS NOT NULL,
               time < run_start - INTERVAL 120 DAY)) AS removed_in
    FROM handed)
SELECT run_start, store, hostname, count(*) FILTER (added_in = run_no) AS n_added,
       count(*) FILTER (removed_in = run_no) AS n_removed, count(*) FILTER (stays) AS n_kept,
       min(time) FILTER (stays) AS oldest_kept
FROM (SELECT *, added_in <= run_no AND coalesce(removed_in > run_no, true) AS stays
      FROM lives, runs)
GROUP BY ALL
"""
