"""DuckDB reference SQL for the output of `queries.streams` once all input has been processed."""

from fleetlens.queries.snapshot_sql import (
    IS_ACTIVE,
    ON_TIME,
    WITH,
    scale_expr,
    current_scores_cte,
    forest_scores_cte,
)

_STREAM_SCORES_CTE = current_scores_cte(f"{IS_ACTIVE} AND {ON_TIME}")

MONITOR_FLEET_STREAM = f"{WITH} {_STREAM_SCORES_CTE} SELECT * FROM minutes"

_WITH_RAISED_ALERTS = f"""{WITH} {_STREAM_SCORES_CTE},
raised AS (
    SELECT s.hostname, feature_set AS feature, sample_id, s.ts AS sample_ts, -1 AS status, score,
           max(received_at) AS datetime
    FROM (SELECT *, unnest(string_split(sample_id, '|')) AS doc_id FROM scores WHERE score < -0.1) s
    JOIN docs USING (doc_id) GROUP BY ALL)
"""

MONITOR_FLEET_ALERTS = (
    f"{_WITH_RAISED_ALERTS} SELECT unnest(['main', 'mirror']) AS store, * FROM raised"
)

MONITOR_EXISTING_TABLES = f"""{_WITH_RAISED_ALERTS}
SELECT 'main' AS store, * FROM main UNION ALL SELECT 'mirror', * FROM mirror UNION ALL
SELECT unnest(['main', 'mirror']), hostname, feature, status, score, datetime FROM raised
"""

STREAM_ALERTS = f"""{WITH} {_STREAM_SCORES_CTE}
SELECT sample_id, s.hostname, feature_set AS feature, -1 AS status, score, received_at AS datetime
FROM scores s JOIN docs ON doc_id = sample_id WHERE score < -0.1
"""

_ON_TIME_SAMPLES = f"(SELECT *, doc_id AS sample_id, metricset AS feature_set FROM cells WHERE {ON_TIME})"

STREAM_MODEL_REFRESH = f"""{WITH} {forest_scores_cte("scores", _ON_TIME_SAMPLES, "versions")}
SELECT doc_id, d.hostname, metricset, v.trained_at, score, label
FROM docs d
ASOF JOIN (SELECT hostname, feature_set, trained_at FROM versions) v
ON v.hostname = d.hostname AND v.feature_set = d.metricset AND d.received_at >= v.trained_at
JOIN scores s ON s.sample_id = d.doc_id AND s.trained_at = v.trained_at
"""

STREAM_ALIGN = f"""{WITH},
counted AS (
    SELECT doc_id, hostname, min(place) AS place, ts, date_trunc('minute', ts) AS minute,
           list(if(finite, value, NULL) ORDER BY place) AS features
    FROM all_cells WHERE hostname IS NOT NULL AND {ON_TIME}
    GROUP BY doc_id, hostname, ts HAVING bool_or(finite)),
picks AS (
    SELECT DISTINCT ON (hostname, minute, place)
           *, count(*) OVER (PARTITION BY hostname, minute) AS n_documents
    FROM counted ORDER BY ts DESC, doc_id DESC)
SELECT hostname, minute, string_agg(doc_id, '|' ORDER BY place) AS sample_id,
       flatten(list(features ORDER BY place)) AS features, n_documents
FROM picks GROUP BY hostname, minute, n_documents HAVING count(*) = 5
"""

STREAM_HOST_HEARTBEAT = f"""{WITH}
SELECT hostname, count(*) AS n_heartbeats, min(received_at) AS first_seen,
       max(received_at) AS last_seen,
       last(aim_of_use ORDER BY received_at, doc_id) FILTER (aim_of_use IS NOT NULL) AS aim_of_use,
       last_seen < TIMESTAMP '2025-03-11 23:58:00' AS is_silent
FROM docs WHERE metricset = 'uptime' AND hostname IS NOT NULL GROUP BY hostname
"""

STREAM_RUNNING_SCALERS = f"""{WITH}
SELECT hostname, feature, count(*) AS n, avg(value) AS mean, {scale_expr()} AS scale
FROM cells GROUP BY ALL
"""

STREAM_ALERT_WINDOWS = f"""{WITH}
SELECT time_bucket(INTERVAL 5 MINUTE, datetime) AS window_start, feature, count(*) AS n_alerts,
       count(DISTINCT hostname) AS n_hosts, min(score) AS min_score
FROM main WHERE datetime IS NOT NULL GROUP BY ALL
"""

STREAM_ALERT_SUPPRESSION = f"""{WITH},
notices(hostname, feature, notified_at) AS (
    SELECT hostname, feature, min(datetime) FROM main WHERE datetime IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT hostname, feature, min(datetime) FROM notices JOIN main USING (hostname, feature)
    WHERE datetime >= notified_at + INTERVAL 5 MINUTE GROUP BY ALL)
SELECT hostname, feature, notified_at, count(*) AS n_alerts, min(score) AS min_score
FROM notices JOIN main USING (hostname, feature)
WHERE datetime >= notified_at AND datetime < notified_at + INTERVAL 5 MINUTE GROUP BY ALL
"""
