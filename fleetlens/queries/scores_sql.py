"""DuckDB SQL equivalents of the queries in `queries.scores`."""

from fleetlens.queries.snapshot_sql import SCORE_LABEL_COLUMNS, WITH
from fleetlens.registry import FEATURE_SETS

_MIN_SCORES_CTE = """,
lowest AS (
    SELECT hostname, ts, feature_set, set_no, min(score) AS score, bool_or(label = -1) AS flagged,
           count(*) AS n_documents
    FROM points GROUP BY ALL)"""

HOST_DASHBOARD = f"""{WITH} {_MIN_SCORES_CTE}
SELECT hostname, ts, feature_set, score, flagged AS is_anomaly, n_documents FROM lowest
WHERE hostname = 'template-vm' AND ts >= TIMESTAMP '2025-02-10' AND ts < TIMESTAMP '2025-03-12'
"""

SCORE_SERIES = f"{WITH} SELECT hostname, ts, feature_set, score, label FROM points"

ANOMALY_POINTS = f"""{WITH}
SELECT hostname, ts, feature_set, label, score, score < -0.1 AS is_alert
FROM points WHERE label = -1
"""

ANOMALY_COUNTS = f"""{WITH}
SELECT hostname, feature_set, count(*) AS n_documents, count(*) FILTER (label = -1) AS n_anomalies,
       count(DISTINCT ts) FILTER (label = -1) AS n_anomalous_minutes
FROM points GROUP BY ALL
"""

TRAILING_VIEWS = f"""{WITH}
SELECT hostname, span_days, ts,
       {", ".join(f"min({name}_score) AS {name.lower()}_score" for name in FEATURE_SETS)}
FROM stored
JOIN (SELECT hostname, max(ts) AS last, unnest([7, 15, 30]) AS span_days
      FROM stored GROUP BY hostname) USING (hostname)
WHERE ts >= last - to_hours(24 * span_days) GROUP BY ALL
"""

LATEST_HOST_STATUS = f"""{WITH}
SELECT DISTINCT ON (hostname) hostname, ts, feature_set AS worst_set, score AS worst_score,
       CASE WHEN score < -0.1 THEN 'alert' WHEN score < 0 THEN 'anomaly' ELSE 'normal' END
       AS severity,
       date_diff('minute', ts, TIMESTAMP '2025-03-12 00:03:00') AS minutes_behind
FROM points ORDER BY ts DESC, score, set_no
"""

HOURLY_SCORE_ROLLUP = f"""{WITH} {_MIN_SCORES_CTE}
SELECT date_trunc('hour', ts) AS hour_start, feature_set, count(*) AS n_points,
       count(DISTINCT hostname) AS n_hosts,
       count(DISTINCT hostname) FILTER (score < 0) AS n_anomalous_hosts,
       avg(score) AS mean_score, min(score) AS min_score,
       first(hostname ORDER BY score, hostname) AS worst_host
FROM lowest GROUP BY ALL
"""

ANOMALY_EPISODES = f"""{WITH},
anomalous AS (
    SELECT hostname, feature_set, ts, min(score) AS score,
           ts - to_minutes(row_number() OVER (PARTITION BY hostname, feature_set ORDER BY ts))
           AS run
    FROM points WHERE label = -1 GROUP BY hostname, feature_set, ts)
SELECT hostname, feature_set, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_minutes,
       min(score) AS min_score, first(ts ORDER BY score, ts) AS worst_ts
FROM anomalous GROUP BY hostname, feature_set, run
"""

ANOMALY_PATTERNS = f"""{WITH} {_MIN_SCORES_CTE}
SELECT coalesce(flagged_sets, 'none') AS pattern, count(*) AS n_minutes,
       count(DISTINCT hostname) AS n_hosts, count(*) FILTER (all_flagged) AS n_all_flagged
FROM (SELECT hostname, bool_or(flagged AND feature_set = 'ALL') AS all_flagged,
             string_agg(feature_set, '+' ORDER BY set_no) FILTER (flagged AND feature_set != 'ALL')
             AS flagged_sets
      FROM lowest GROUP BY hostname, ts)
GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""{WITH} {_MIN_SCORES_CTE},
compared AS (
    SELECT feature_set, threshold, hostname, score < threshold AS alerts,
           count(*) FILTER (score < threshold)
           OVER (PARTITION BY feature_set, threshold, ts::DATE) AS that_day
    FROM (SELECT feature_set, unnest([0, -0.05, -0.1, -0.15, -0.2]::DOUBLE[]) AS threshold
          FROM sets)
    LEFT JOIN lowest USING (feature_set))
SELECT feature_set, threshold, count(hostname) AS n_points, count(*) FILTER (alerts) AS n_alerts,
       count(DISTINCT hostname) FILTER (alerts) AS n_hosts, max(that_day) AS peak_day_alerts
FROM compared GROUP BY ALL
"""

WEEKLY_SCORES = f"""{WITH}
SELECT date_trunc('week', run_day)::DATE AS week_start, feature_set,
       list(score ORDER BY score) AS ordered
FROM points GROUP BY ALL
"""

EXACT_ANOMALOUS_HOSTS = f"""{WITH}
SELECT day, s.feature_set, span_days, count(hostname) AS n_anomalies,
       count(DISTINCT hostname) AS approx_hosts
FROM (SELECT DISTINCT ts::DATE AS day, feature_set, unnest([7, 15, 30]) AS span_days FROM points) s
LEFT JOIN (FROM points WHERE label = -1) p
ON p.feature_set = s.feature_set AND p.ts::DATE <= day AND p.ts::DATE > day - span_days
GROUP BY ALL
"""

EXPORT_SCORE_DOCUMENTS = f"""{WITH}
SELECT strftime(run_day, 'scores-%Y.%m.%d') AS index_name, hostname,
       strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS timestamp_text, ts, {SCORE_LABEL_COLUMNS}
FROM stored
"""

COMPACT_SCORE_DOCUMENTS = f"""{WITH}
SELECT DISTINCT ON (hostname, ts) hostname, ts, run_day, {SCORE_LABEL_COLUMNS},
       count(*) OVER (PARTITION BY hostname, ts) AS n_copies
FROM stored
ORDER BY all_score, run_day, cpu_score, memory_score, load_score, socket_summary_score,
         process_summary_score
"""

PURGE_SCORE_DOCUMENTS = """
SELECT run_day, count(*) AS n_before, count(DISTINCT hostname) AS n_hosts,
       count(*) FILTER (run_day >= DATE '2024-11-12') AS n_after
FROM score_docs GROUP BY run_day
"""

SCORING_OUTAGES = f"""{WITH},
reported AS (
    SELECT hostname, date_trunc('minute', ts) AS minute FROM docs
    WHERE hostname IS NOT NULL AND metricset IN (SELECT metricset FROM features)
    GROUP BY ALL HAVING count(DISTINCT metricset) = 5),
unscored AS (
    SELECT *, place - row_number() OVER (PARTITION BY hostname ORDER BY minute) AS stretch
    FROM (SELECT *, row_number() OVER (PARTITION BY hostname ORDER BY minute) AS place
          FROM reported) r
    WHERE NOT EXISTS (FROM stored s WHERE s.hostname = r.hostname AND s.ts = r.minute))
SELECT hostname, min(minute) AS start_ts, max(minute) AS end_ts, count(*) AS n_minutes
FROM unscored GROUP BY hostname, stretch
"""
