"""The results of `queries.scoring` in DuckDB's SQL, with the trees walked by recursion."""

from fleetlens.queries.feed_sql import WITH_LINES
from fleetlens.queries.snapshot_sql import (
    CONTAMINATION,
    EVER,
    IS_ACTIVE,
    LAST_5_MINUTES,
    LAST_30_DAYS,
    NOW,
    SCORE_LABEL_COLUMNS,
    WITH,
    current_scores_cte,
    forest_scores_cte,
)
from fleetlens.registry import FEATURE_SETS, FEATURES

_RECENT_SCORES_CTE = current_scores_cte(f"{IS_ACTIVE} AND {LAST_5_MINUTES}")
_IS_STORED = "EXISTS (FROM stored s WHERE s.hostname = m.hostname AND s.ts = m.ts)"

SCORE_FLEET = f"""{WITH} {_RECENT_SCORES_CTE}
SELECT hostname, ts, DATE '2025-03-12' AS run_day, {SCORE_LABEL_COLUMNS}, {_IS_STORED} AS already_stored
FROM minutes m
"""

ALERT_FLEET = f"""{WITH} {_RECENT_SCORES_CTE}
SELECT unnest(['main', 'mirror']) AS store, hostname, feature_set AS feature, sample_id,
       ts AS sample_ts, -1 AS status, score, {NOW} AS datetime
FROM scores WHERE score < -0.1
"""

DELIVER_PLAIN_ALERTS = f"""{WITH} {_RECENT_SCORES_CTE}
SELECT 'main' AS store, * FROM main UNION ALL SELECT 'mirror', * FROM mirror UNION ALL
SELECT unnest(['main', 'mirror']), hostname, feature_set, -1, score, {NOW}
FROM scores WHERE score < -0.1
"""

RUN_REPORT = f"""{WITH} {_RECENT_SCORES_CTE},
recent AS (
    SELECT * FROM docs WHERE {LAST_5_MINUTES} AND metricset IN (SELECT metricset FROM features)),
received AS (
    SELECT hostname, metricset AS feature_set FROM recent
    UNION ALL
    SELECT hostname, 'ALL' FROM recent
    GROUP BY hostname, date_trunc('minute', ts) HAVING count(DISTINCT metricset) = 5),
counted AS (
    SELECT hostname, feature_set,
           (SELECT count(*) FROM received r
            WHERE r.hostname = e.hostname AND r.feature_set = e.feature_set) AS n_rows,
           (SELECT count(*) FROM scores s
            WHERE s.hostname = e.hostname AND s.feature_set = e.feature_set) AS n_scored,
           (SELECT count(*) FROM latest m
            WHERE m.hostname = e.hostname AND e.feature_set IN (m.feature_set, 'ALL')) AS n_models
    FROM (SELECT hostname, unnest((SELECT list(feature_set) FROM sets)) AS feature_set
          FROM active) e)
SELECT hostname, feature_set, n_rows, n_scored,
       CASE WHEN n_rows = 0 THEN 'no_data'
            WHEN n_models < if(feature_set = 'ALL', 6, 1) THEN 'no_model'
            WHEN n_scored = 0 THEN 'feature_mismatch' ELSE 'ok' END AS outcome
FROM counted
"""

CATCH_UP_SCORES = f"""{WITH} {current_scores_cte(f"{IS_ACTIVE} AND {LAST_30_DAYS}")}
SELECT hostname, ts, DATE '2025-03-12' AS run_day, {SCORE_LABEL_COLUMNS}
FROM minutes m WHERE NOT {_IS_STORED}
"""

RESCORE_SAMPLES = f"""{WITH} {current_scores_cte(EVER)}
SELECT hostname, feature_set, sample_id, date_trunc('minute', ts) AS minute, raw_score, score, label
FROM scores
"""

SCALE_SAMPLES = f"""{WITH}
SELECT doc_id, hostname, metricset, trained_at,
       list((value - means[i]) / scales[i] ORDER BY i) AS scaled
FROM (SELECT *, list_position(feature_names, feature) AS i
      FROM cells JOIN (SELECT * EXCLUDE (trees), feature_set AS metricset FROM latest)
      USING (hostname, metricset))
WHERE i > 0 GROUP BY ALL HAVING count(*) = any_value(len(means))
"""

RECALIBRATE_OFFSETS = f"""{WITH} {current_scores_cte(LAST_30_DAYS)}
SELECT hostname, feature_set, count(*) AS n, {CONTAMINATION} AS contamination,
       score_offset AS old_offset,
       if(contamination < 0.001, quantile_cont(raw_score, 0.0007), quantile_cont(raw_score, 0.005))
       AS new_offset,
       count(*) FILTER (raw_score < score_offset) AS n_flagged_before
FROM scores GROUP BY hostname, feature_set, score_offset
"""

_RECENT_SAMPLES = f"(SELECT *, doc_id AS sample_id, metricset AS feature_set FROM cells WHERE {LAST_30_DAYS})"

COMPARE_MODEL_VERSIONS = f"""{WITH} {forest_scores_cte("scores", _RECENT_SAMPLES, "versions WHERE age <= 2")}
SELECT n.hostname, n.feature_set, count(*) AS n,
       count(*) FILTER (o.score < 0) AS n_flagged_old,
       count(*) FILTER (n.score < 0) AS n_flagged_new,
       count(*) FILTER (o.label != n.label) AS n_flips,
       avg(abs(n.score - o.score)) AS mean_abs_change
FROM scores n JOIN scores o USING (sample_id) WHERE n.age = 1 AND o.age = 2 GROUP BY ALL
"""

_ALL_SAMPLES = "(SELECT *, doc_id AS sample_id, metricset AS feature_set FROM cells)"

# Lowering a model's means raises its scaled values. `age` carries the shift through the walk.
_SHIFTED_MODELS = """(
    SELECT * REPLACE (shift AS age, [means[i] - shift * scales[i] FOR i IN range(1, len(means) + 1)]
                      AS means)
    FROM (SELECT *, unnest([0, 1, 3, 6]) AS shift FROM latest))"""

EVALUATE_DETECTION = f"""{WITH} {forest_scores_cte("scores", _ALL_SAMPLES, _SHIFTED_MODELS)},
rounded AS (SELECT hostname, feature_set, age, sample_id, round(score, 9) AS score FROM scores)
SELECT hostname, feature_set AS metricset, p.age AS shift,
       count(*) FILTER (o.sample_id = p.sample_id) AS n,
       count(*) FILTER (o.score < 0) // n AS n_flagged_original,
       count(*) FILTER (p.score < 0) // n AS n_flagged_planted,
       count(*) FILTER (o.score < -0.1) // n AS n_alerts_original,
       count(*) FILTER (p.score < -0.1) // n AS n_alerts_planted,
       avg(sign(o.score - p.score) + 1) / 2 AS auc
FROM rounded o JOIN rounded p USING (hostname, feature_set)
WHERE o.age = 0 AND p.age > 0 GROUP BY hostname, feature_set, p.age
"""

EXPLAIN_ALERTS = f"""{WITH} {current_scores_cte(LAST_30_DAYS)}
SELECT hostname, feature_set, sample_id,
       (row_number() OVER (PARTITION BY sample_id ORDER BY abs(z) DESC, i))::INT AS position,
       score, feature, value, z
FROM (SELECT hostname, feature_set, sample_id, score, unnest(feature_names) AS feature,
             unnest(unscaled) AS value, generate_subscripts(z, 1) AS i, unnest(z) AS z
      FROM scores WHERE score < -0.1)
QUALIFY position <= 3
"""

_SCORE_ARRAY = f"[{', '.join(f'{name.lower()}_score' for name in FEATURE_SETS)}]"

# Unlike the job, this scores every minute twice.
RESCORE_CHANGED_MINUTES = f"""{WITH_LINES},
merged_cells AS (
    SELECT doc_id, hostname, metricset, ts, place, feature, value
    FROM cells ANTI JOIN last_lines USING (doc_id)
    UNION ALL
    SELECT doc_id, hostname, metricset, ts, place, feature, raw[place]
    FROM last_lines JOIN features USING (metricset) WHERE isfinite(raw[place])),
earlier AS (
    WITH RECURSIVE source AS (FROM cells) {current_scores_cte(EVER, "source")}
    SELECT hostname, ts, {_SCORE_ARRAY} AS old_scores FROM minutes),
later AS (
    WITH RECURSIVE source AS (FROM merged_cells) {current_scores_cte(EVER, "source")}
    SELECT hostname, ts, {_SCORE_ARRAY} AS new_scores FROM minutes)
SELECT hostname, ts,
       CASE WHEN old_scores IS NULL THEN 'added'
            WHEN new_scores IS NULL THEN 'withdrawn'
            WHEN list_max([abs(p[1] - p[2]) FOR p IN list_zip(old_scores, new_scores)]) > 1e-9
            THEN 'revised' END AS change,
       old_scores, new_scores
FROM earlier FULL JOIN later USING (hostname, ts) WHERE change IS NOT NULL
"""

SIMILAR_INCIDENTS = f"""{WITH} {current_scores_cte(EVER)},
incidents AS MATERIALIZED (
    SELECT hostname, ts AS minute, score,
           [coalesce(z[list_position(feature_names, path)], 0)
            FOR path IN {[feature.path for feature in FEATURES]}] AS profile
    FROM scores WHERE feature_set = 'ALL' AND score < -0.1),
pairs AS (
    SELECT i.hostname, i.minute, i.score, m.hostname AS match_hostname, m.minute AS match_minute,
           list_distance(i.profile, m.profile) AS distance
    FROM incidents i LEFT JOIN incidents m
    ON m.minute < i.minute AND (m.hostname != i.hostname OR m.minute <= i.minute - INTERVAL 1 DAY))
SELECT hostname, minute,
       row_number() OVER (PARTITION BY hostname, minute
                          ORDER BY round(distance, 6), match_minute DESC, match_hostname
       )::INT AS position,
       score, match_hostname, match_minute, distance
FROM pairs QUALIFY position <= 3
"""
