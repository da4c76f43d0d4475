"""Shared DuckDB SQL fragments, evaluated as of the snapshot time.

Unlike the Spark jobs, they use long format (one row per document and feature), so that the two
implementations being compared do not share bugs. Times are cast to timezone-naive UTC timestamps.
"""

from __future__ import annotations

from fleetlens.registry import FEATURE_SETS, FEATURES, METRICSETS

NOW = "TIMESTAMP '2025-03-12 00:03:30'"
EVER = "true"
LAST_30_DAYS = "ts >= TIMESTAMP '2025-02-10'"
LAST_5_MINUTES = "ts >= TIMESTAMP '2025-03-11 23:58:00'"
ON_TIME = "ts >= date_trunc('minute', received_at) - INTERVAL 5 MINUTE"
IS_ACTIVE = "hostname IN (SELECT hostname FROM active)"
CONTAMINATION = (
    "if(feature_set IN ('socket_summary', 'process_summary'), 0.0007, 0.005)::DOUBLE"
)

QUOTED_FIELD_BY_PATH = {
    f.path: ".".join(f'"{level}"' for level in f.path.split(".")) for f in FEATURES
}
SCORE_LABEL_COLUMNS = ", ".join(
    f"{s.lower()}_score, {s.lower()}_label" for s in FEATURE_SETS
)

_FEATURE_ROWS = ", ".join(
    f"({n}, '{f.path}', '{f.metricset}')" for n, f in enumerate(FEATURES, 1)
)
_SET_ROWS = ", ".join(f"({n}, '{name}')" for n, name in enumerate(FEATURE_SETS, 1))
_VALUES = ", ".join(f"{field}::DOUBLE" for field in QUOTED_FIELD_BY_PATH.values())
_UNPIVOTED_SCORES = " UNION ALL ".join(
    f"SELECT hostname, ts, run_day, '{name}' AS feature_set, {n} AS set_no, "
    f"{name.lower()}_score AS score, {name.lower()}_label AS label FROM stored"
    for n, name in enumerate(FEATURE_SETS, 1)
)


def _utc(*columns: str) -> str:
    return f"* REPLACE ({', '.join(f'make_timestamp(epoch_us({c})) AS {c}' for c in columns)})"


WITH = f"""
WITH RECURSIVE
features(place, feature, metricset) AS (VALUES {_FEATURE_ROWS}),
sets(set_no, feature_set) AS (VALUES {_SET_ROWS}),
docs AS (SELECT {_utc("ts", "received_at")}, [{_VALUES}] AS raw FROM metric_docs),
versions AS (
    SELECT {_utc("trained_at")},
           row_number() OVER (PARTITION BY hostname, feature_set ORDER BY trained_at DESC) AS age
    FROM saved_models),
latest AS (SELECT * FROM versions WHERE age = 1),
stored AS (SELECT {_utc("ts")} FROM score_docs),
points AS ({_UNPIVOTED_SCORES}),
main AS (SELECT {_utc("datetime")} FROM alerts_main),
mirror AS (SELECT {_utc("datetime")} FROM alerts_mirror),
active AS (
    SELECT hostname, count(*) AS n_documents FROM docs
    WHERE index_day = DATE '2025-03-12' AND metricset = 'uptime' AND aim_of_use = 'PROD'
      AND hostname IS NOT NULL
    GROUP BY ALL),
all_cells AS (
    SELECT doc_id, hostname, metricset, index_day, ts, received_at, place, feature,
           raw[place] AS value, coalesce(isfinite(raw[place]), false) AS finite
    FROM docs JOIN features USING (metricset)),
cells AS (SELECT * FROM all_cells WHERE hostname IS NOT NULL AND finite)"""


def aligned_samples_cte(name: str, source_table: str) -> str:
    """Build CTE `name`: the feature rows of `source_table` and its minute-aligned ALL samples."""
    return f""",
{name}_picks AS (
    SELECT DISTINCT ON (hostname, metricset, date_trunc('minute', ts))
           hostname, set_no, date_trunc('minute', ts) AS minute, doc_id
    FROM {source_table} JOIN sets ON feature_set = metricset ORDER BY ts DESC, doc_id DESC),
{name}_minutes AS (
    SELECT hostname, minute, string_agg(doc_id, '|' ORDER BY set_no) AS sample_id,
           unnest(list(doc_id)) AS doc_id
    FROM {name}_picks GROUP BY hostname, minute HAVING count(*) = {len(METRICSETS)}),
{name} AS (
    SELECT hostname, metricset AS feature_set, doc_id AS sample_id, ts, place, feature, value
    FROM {source_table}
    UNION ALL
    SELECT m.hostname, 'ALL', sample_id, minute, place, feature, value
    FROM {name}_minutes m JOIN {source_table} USING (doc_id))"""


def complete_samples_cte(predicate: str) -> str:
    """Build CTEs `complete` (feature rows of complete samples) and `six_sets` (which adds ALL)."""
    return f""",
complete AS (
    SELECT * FROM cells WHERE {predicate}
    QUALIFY count(*) OVER (PARTITION BY doc_id)
            = count(DISTINCT feature) OVER (PARTITION BY hostname, metricset))
{aligned_samples_cte("six_sets", "complete")}"""


def forest_scores_cte(name: str, samples: str, models: str) -> str:
    """Build CTE `name`, which scores each sample with every compatible model for its series."""
    avg_path_length_sql = (
        "CASE WHEN {0} <= 2 THEN {0} - 1 "
        "ELSE 2 * (ln({0} - 1) + 0.5772156649015329::DOUBLE) - 2 * ({0} - 1) / {0} END"
    )
    return f""",
{name}_models AS MATERIALIZED (SELECT row_number() OVER () AS model, * FROM {models}),
{name}_nodes AS MATERIALIZED (
    SELECT model, tree, unnest(range(len(t.feature))) AS node, unnest(t.feature) AS split,
           unnest(t.threshold) AS threshold, unnest(t.left_child) AS left_child,
           unnest(t.right_child) AS right_child, unnest(t.n_rows) AS n_rows
    FROM (SELECT model, unnest(range(len(trees))) AS tree, unnest(trees) AS t FROM {name}_models)),
{name}_scaled AS MATERIALIZED (
    SELECT row_number() OVER () AS point, * FROM (
        SELECT model, sample_id, ts, list(value ORDER BY i) AS unscaled,
               list((value - means[i]) / scales[i] ORDER BY i) AS z
        FROM {samples} JOIN (
            SELECT model, hostname, feature_set, means, scales, unnest(feature_names) AS feature,
                   generate_subscripts(feature_names, 1) AS i
            FROM {name}_models) USING (hostname, feature_set, feature)
        GROUP BY model, sample_id, ts HAVING count(*) = any_value(len(means)))),
{name}_steps(point, model, tree, node, depth) AS (
    SELECT point, model, tree, node, 0 FROM {name}_scaled JOIN {name}_nodes USING (model)
    WHERE node = 0
    UNION ALL
    SELECT point, s.model, tree, if(z[split + 1] <= threshold, left_child, right_child), depth + 1
    FROM {name}_steps s JOIN {name}_nodes USING (model, tree, node) JOIN {name}_scaled USING (point)
    WHERE split >= 0),
{name}_paths AS (
    SELECT point, avg((depth + {avg_path_length_sql.format("n_rows")}) / {avg_path_length_sql.format("sample_size")})
           AS path
    FROM {name}_steps JOIN {name}_nodes USING (model, tree, node) JOIN {name}_models USING (model)
    WHERE split < 0 GROUP BY point),
{name} AS (
    SELECT hostname, feature_set, sample_id, ts, trained_at, age, feature_names, unscaled, z,
           score_offset, if(sample_size = 1, -0.5, -pow(2, -path)) AS raw_score,
           raw_score - score_offset AS score, if(score < 0, -1, 1) AS label
    FROM {name}_paths JOIN {name}_scaled USING (point) JOIN {name}_models USING (model))"""


def current_scores_cte(predicate: str, source_table: str = "cells") -> str:
    """Build CTEs `scores` (all six feature sets, latest models) and `minutes` (scores pivoted)."""
    pivot_columns = ", ".join(
        f"max({field}) FILTER (s.feature_set = '{name}') AS {name.lower()}_{field}"
        for name in FEATURE_SETS
        for field in ("score", "label")
    )
    return f""",
scorable AS (
    SELECT c.* FROM (SELECT * FROM {source_table} WHERE {predicate}) c
    JOIN latest m ON m.hostname = c.hostname AND m.feature_set = c.metricset
    QUALIFY count(*) FILTER (list_contains(feature_names, feature)) OVER (PARTITION BY doc_id)
            = len(feature_names))
{aligned_samples_cte("offered", "scorable")}
{forest_scores_cte("scores", "offered", "latest")},
minutes AS (
    SELECT a.hostname, a.ts, {pivot_columns}
    FROM (SELECT hostname, ts, unnest(string_split(sample_id, '|') || [sample_id]) AS sample_id
          FROM scores WHERE feature_set = 'ALL') a
    JOIN scores s USING (sample_id) GROUP BY ALL)"""


def scale_expr(column: str = "value") -> str:
    """Return a SQL aggregate for the population standard deviation, or 1 for a constant column."""
    return f"if(min({column}) = max({column}), 1, stddev_pop({column}))"
