"""DuckDB SQL equivalents of the queries in `queries.alerts`."""

from fleetlens.queries.snapshot_sql import NOW, WITH

_STORES_CTE = """,
stores AS (SELECT 'main' AS store, * FROM main UNION ALL SELECT 'mirror', * FROM mirror)"""

ADMIN_DASHBOARD = f"""{WITH}
SELECT row_number() OVER (ORDER BY datetime DESC, score, hostname, feature) AS position, *
FROM main WHERE datetime BETWEEN TIMESTAMP '2025-02-10' AND {NOW}
"""

TOP_ALERTING_HOSTS = f"""{WITH}
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY n_alerts DESC, min_score, hostname))::INT
       AS position,
       hostname, n_alerts, n_sets, min_score
FROM (SELECT datetime::DATE AS day, hostname, count(*) AS n_alerts,
             count(DISTINCT feature)::INT AS n_sets, min(score) AS min_score
      FROM main WHERE datetime IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
"""

ALERTS_WITHOUT_SCORES = f"""{WITH}
SELECT hostname, feature, score, datetime, count(*) AS n_copies FROM main a
WHERE NOT EXISTS (
    FROM points p
    WHERE p.hostname = a.hostname AND p.feature_set = a.feature AND p.score = a.score
      AND p.ts BETWEEN date_trunc('minute', a.datetime) - INTERVAL 5 MINUTE AND a.datetime)
GROUP BY ALL
"""

ALERT_METRIC_CONTEXT = f"""{WITH},
questions AS (
    SELECT DISTINCT hostname, a.feature, datetime, metricset
    FROM main a JOIN features f ON a.feature IN (f.metricset, 'ALL')
    WHERE datetime >= TIMESTAMP '2025-02-10'),
answers AS (
    SELECT DISTINCT ON (hostname, metricset, ts) hostname, metricset, ts, doc_id,
           list(if(finite, value, NULL) ORDER BY place) AS features
    FROM all_cells GROUP BY hostname, metricset, ts, doc_id ORDER BY doc_id DESC)
SELECT q.*, doc_id, ts AS doc_ts, features
FROM questions q ASOF LEFT JOIN answers a
ON a.hostname = q.hostname AND a.metricset = q.metricset AND q.datetime >= a.ts
"""

ALERT_HOST_GROUPS = f"""{WITH},
visits AS (
    SELECT *, count(*) OVER (PARTITION BY hostname) AS n
    FROM (SELECT DISTINCT hostname, time_bucket(INTERVAL 5 MINUTE, datetime) AS start
          FROM main WHERE datetime IS NOT NULL)),
links AS MATERIALIZED (
    SELECT a.hostname, b.hostname AS partner FROM visits a JOIN visits b USING (start)
    WHERE a.hostname != b.hostname
    GROUP BY ALL HAVING count(*) >= 3 AND 10 * count(*) >= max(greatest(a.n, b.n))),
reach(origin, hostname) AS (
    SELECT hostname, hostname FROM visits
    UNION
    SELECT origin, partner FROM reach JOIN links USING (hostname))
SELECT origin AS hostname, (SELECT count(*) FROM visits v WHERE v.hostname = origin) AS n_windows,
       (SELECT count(*) FROM links l WHERE l.hostname = origin) AS n_links,
       min(reach.hostname) AS group_name, count(*) AS group_size
FROM reach GROUP BY origin
"""

PURGE_ALERTS = f"""{WITH} {_STORES_CTE}
SELECT * FROM stores WHERE datetime IS NULL OR datetime >= {NOW} - INTERVAL 120 DAY
"""

COMPARE_ALERT_STORES = f"""{WITH} {_STORES_CTE}
SELECT hostname, feature, score, datetime::DATE AS day, count(*) FILTER (store = 'main') AS n_main,
       count(*) FILTER (store = 'mirror') AS n_mirror,
       if(n_main < n_mirror, 'main', 'mirror') AS short_store
FROM stores GROUP BY hostname, feature, score, day HAVING n_main != n_mirror
"""

REPAIR_ALERT_STORES = f"""{WITH} {_STORES_CTE}
SELECT *, false AS copied FROM stores
UNION ALL
SELECT if(store = 'main', 'mirror', 'main'), hostname, feature, status, score, datetime, true
FROM stores
WINDOW either AS (PARTITION BY hostname, feature, score, datetime::DATE),
       own AS (PARTITION BY hostname, feature, score, datetime::DATE, store)
QUALIFY row_number() OVER (own ORDER BY datetime DESC)
        <= 2 * count(*) OVER own - count(*) OVER either
"""
