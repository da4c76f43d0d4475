"""DuckDB reference SQL for `queries.steps`."""

from fleetlens.queries.snapshot_sql import (
    EVER,
    IS_ACTIVE,
    NOW,
    WITH,
    current_scores_cte,
)

READ_DOCUMENTS = f"""{WITH}
SELECT strftime(index_day, 'metrics-%Y.%m.%d') AS index_name, metricset, count(*) AS n_documents,
       count(DISTINCT hostname) AS n_hosts, min(ts) AS first_ts, max(ts) AS last_ts
FROM docs GROUP BY ALL
"""

READ_MODELS = f"""{WITH}
SELECT DISTINCT ON (hostname, feature_set) * EXCLUDE (trees, age)
FROM versions WHERE trained_at <= TIMESTAMP '2025-03-09' ORDER BY trained_at DESC
"""

ACTIVE_HOSTS = f"{WITH} SELECT * FROM active"

RESTRICT_TO_HOSTS = f"""{WITH}
SELECT doc_id, hostname, metricset, aim_of_use, ts FROM docs WHERE {IS_ACTIVE}
"""

SELECT_FEATURES = f"""{WITH}
SELECT doc_id, hostname, metricset, ts, list(if(finite, value, NULL) ORDER BY feature) AS readings
FROM all_cells WHERE hostname IS NOT NULL GROUP BY ALL
"""

ORDER_SERIES = f"""{WITH}
SELECT doc_id, hostname, metricset,
       row_number() OVER (PARTITION BY hostname, metricset ORDER BY ts, doc_id) AS position,
       strftime(ts, '%Y-%m-%d-%H:%M') AS minute_key, date_trunc('minute', ts) AS minute
FROM docs WHERE hostname IS NOT NULL AND metricset IN (SELECT metricset FROM features)
"""

ATTACH_MODELS = f"""{WITH}
SELECT doc_id, hostname, metricset, trained_at
FROM cells
JOIN (SELECT hostname, feature_set AS metricset, trained_at, len(feature_names) AS n_needed,
             unnest(feature_names) AS feature
      FROM latest) USING (hostname, metricset, feature)
GROUP BY ALL HAVING count(*) = any_value(n_needed)
"""

COMBINE_SCORES = f"{WITH} {current_scores_cte(EVER)} SELECT * FROM minutes"

DETECT_ALERTS = f"""{WITH} {current_scores_cte(EVER)}
SELECT hostname, feature_set AS feature, -1 AS status, score, {NOW} AS datetime, sample_id,
       ts AS sample_ts
FROM scores WHERE score < -0.1
"""
