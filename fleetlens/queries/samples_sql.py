"""DuckDB SQL equivalents of the queries in `queries.samples`."""

from fleetlens.queries.snapshot_sql import (
    QUOTED_FIELD_BY_PATH,
    IS_ACTIVE,
    LAST_30_DAYS,
    ON_TIME,
    WITH,
    complete_samples_cte,
)
from fleetlens.registry import FEATURES, METRICSETS

_VECTORS_CTE = """,
vectors AS (
    SELECT doc_id, hostname, metricset, ts, date_trunc('minute', ts) AS minute,
           list(feature ORDER BY feature) AS feature_names, list(value ORDER BY feature) AS features
    FROM complete GROUP BY ALL)"""

_FLAT_COLUMNS = ", ".join(
    f"if(isfinite(raw[{n}]), raw[{n}], NULL) AS {feature.flat_name}"
    for n, feature in enumerate(FEATURES, 1)
)

FLATTEN_DOCUMENTS = f"""{WITH}
SELECT doc_id, hostname, metricset, aim_of_use, ts, strftime(ts, '%Y-%m-%d-%H:%M') AS minute_key,
       strftime(index_day, 'metrics-%Y.%m.%d') AS index_name, {_FLAT_COLUMNS}
FROM docs
"""

DROP_RESENT_DOCUMENTS = f"""{WITH}
SELECT doc_id, hostname, metricset, ts, received_at, count(*) OVER copies AS n_copies
FROM docs
WINDOW copies AS (PARTITION BY hostname, metricset, aim_of_use, ts, {", ".join(QUOTED_FIELD_BY_PATH.values())})
QUALIFY row_number() OVER (copies ORDER BY received_at, doc_id) = 1
"""

HOST_WORKLIST = f"""{WITH}
SELECT hostname, n_documents,
       (row_number() OVER (ORDER BY n_documents DESC, hostname))::INT AS position,
       least(count(*) OVER (), 10000)::INT AS list_size, count(*) OVER () AS n_active
FROM active QUALIFY position <= 10000
"""

TRAINING_SAMPLES = f"""{WITH} {complete_samples_cte(f"{IS_ACTIVE} AND {LAST_30_DAYS}")} {_VECTORS_CTE}
SELECT * FROM vectors
"""

CAP_SERIES = f"""{WITH}
SELECT doc_id, hostname, metricset, ts,
       (row_number() OVER (series ORDER BY ts, doc_id))::INT AS position,
       count(*) OVER series AS n_in_series
FROM docs
WHERE hostname IS NOT NULL AND metricset IN (SELECT metricset FROM features) AND {LAST_30_DAYS}
WINDOW series AS (PARTITION BY hostname, metricset)
QUALIFY position <= 50000
"""

ORDERED_COMPLETE_SAMPLES = f"""{WITH} {complete_samples_cte(LAST_30_DAYS)} {_VECTORS_CTE}
SELECT doc_id, hostname, metricset, features, count(*) OVER series AS n_samples,
       row_number() OVER (series ORDER BY ts, doc_id) AS position
FROM vectors WINDOW series AS (PARTITION BY hostname, metricset)
"""

APPLY_PER_SERIES = f"""
WITH RECURSIVE ordered AS MATERIALIZED ({ORDERED_COMPLETE_SAMPLES}),
smooth AS (
    SELECT doc_id, hostname, metricset, position, features AS smoothed
    FROM ordered WHERE position = 1
    UNION ALL
    SELECT o.doc_id, o.hostname, o.metricset, o.position,
           [0.1::DOUBLE * pair[1] + 0.9::DOUBLE * pair[2] FOR pair IN list_zip(features, smoothed)]
    FROM smooth s JOIN ordered o
    ON o.hostname = s.hostname AND o.metricset = s.metricset AND o.position = s.position + 1)
SELECT * FROM smooth
"""

ALIGN_METRICSETS = f"""{WITH} {complete_samples_cte(LAST_30_DAYS)}
SELECT hostname, ts AS minute, sample_id, list(feature ORDER BY place) AS feature_names,
       list(value ORDER BY place) AS features
FROM six_sets WHERE feature_set = 'ALL' GROUP BY ALL
"""

ALIGN_EVERY_COMBINATION = f"""{WITH} {complete_samples_cte(f"hostname = 'app1' AND {LAST_30_DAYS}")} {_VECTORS_CTE}
SELECT hostname, minute,
       concat_ws('|', c.doc_id, m.doc_id, l.doc_id, s.doc_id, p.doc_id) AS sample_id,
       c.features || m.features || l.features || s.features || p.features AS features
FROM (FROM vectors WHERE metricset = 'cpu') c
JOIN (FROM vectors WHERE metricset = 'memory') m USING (hostname, minute)
JOIN (FROM vectors WHERE metricset = 'load') l USING (hostname, minute)
JOIN (FROM vectors WHERE metricset = 'socket_summary') s USING (hostname, minute)
JOIN (FROM vectors WHERE metricset = 'process_summary') p USING (hostname, minute)
"""

ALIGNMENT_AUDIT = f"""{WITH} {complete_samples_cte(LAST_30_DAYS)} {_VECTORS_CTE}
SELECT hostname, count(*) AS n_minutes, count(*) FILTER (list_min(n) > 0) AS n_complete,
       [{", ".join(f"count(*) FILTER (n[{i}] = 0)" for i in range(1, 6))}] AS n_missing,
       count(*) FILTER (list_min(n) > 0 AND list_max(n) > 1) AS n_crowded,
       sum(n[1]::HUGEINT * n[2] * n[3] * n[4] * n[5])::DECIMAL(38, 0) AS n_combinations
FROM (SELECT hostname,
             [{", ".join(f"count(*) FILTER (metricset = '{name}')" for name in METRICSETS)}] AS n
      FROM vectors GROUP BY hostname, minute)
GROUP BY hostname
"""

FEATURE_COMPLETENESS = f"""{WITH}
SELECT hostname, feature, metricset, count(*) AS n_documents,
       count(*) FILTER (value IS NULL) AS n_null,
       count(value) FILTER (NOT finite) AS n_non_finite, max(ts) FILTER (finite) AS last_finite_ts,
       CASE WHEN bool_and(finite) THEN 'full' WHEN bool_or(finite) THEN 'gaps' ELSE 'absent' END
       AS status
FROM all_cells WHERE hostname IS NOT NULL AND {LAST_30_DAYS} GROUP BY ALL
"""

LATE_ARRIVALS = f"""{WITH}
SELECT hostname, count(*) AS n_documents, count(*) FILTER (NOT {ON_TIME}) AS n_late,
       count(*) FILTER (delay < 0) AS n_ahead, median(delay) AS median_delay_s,
       max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM docs)
WHERE hostname IS NOT NULL GROUP BY hostname
"""

FLEET_CHANGES = f"""{WITH},
listed AS (
    SELECT DISTINCT index_day AS day, hostname FROM docs
    WHERE metricset = 'uptime' AND aim_of_use = 'PROD' AND hostname IS NOT NULL),
listed_before AS (SELECT day + 1 AS day, hostname FROM listed),
changes AS (
    SELECT *, 'joined' AS change FROM (FROM listed EXCEPT FROM listed_before)
    UNION ALL
    SELECT *, (SELECT CASE WHEN count(*) = 0 THEN 'silent'
                           WHEN count(*) FILTER (metricset = 'uptime') = 0 THEN 'no_uptime'
                           ELSE 'not_prod' END
               FROM docs d WHERE d.hostname = gone.hostname AND d.index_day = gone.day)
    FROM (FROM listed_before EXCEPT FROM listed) gone)
SELECT * FROM changes WHERE day BETWEEN DATE '2025-02-08' AND DATE '2025-03-12'
"""

DAILY_FEATURE_VALUES = f"""{WITH}
SELECT index_day, feature, list(value ORDER BY value) AS ordered
FROM all_cells WHERE finite GROUP BY ALL
"""
