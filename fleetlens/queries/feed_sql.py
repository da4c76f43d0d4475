"""DuckDB SQL equivalents of the queries in `queries.feed`."""

from fleetlens.queries.snapshot_sql import QUOTED_FIELD_BY_PATH, WITH
from fleetlens.registry import FEATURE_SETS, FEATURES

_NUMBER_TYPES = {
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}
_PARENT_PATHS = sorted(
    {
        field.rsplit(".", n)[0]
        for field in QUOTED_FIELD_BY_PATH.values()
        for n in range(1, field.count(".") + 1)
    }
)
_HAS_TYPE_MISMATCH = " OR ".join(
    [
        f"json_type(body, '$.{parent}') NOT IN ('OBJECT', 'NULL')"
        for parent in _PARENT_PATHS
    ]
    + [
        f"json_type(body, '$.{QUOTED_FIELD_BY_PATH[f.path]}') NOT IN ('NULL', {_NUMBER_TYPES[f.sql_type]})"
        for f in FEATURES
    ]
)
_FEATURE_VALUES = ", ".join(
    f"try_cast(body ->> '$.{field}' AS DOUBLE)"
    for field in QUOTED_FIELD_BY_PATH.values()
)
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
)


def _string_or_null(path: str) -> str:
    return f"if(json_type(body, '$.{path}') = 'VARCHAR', body ->> '$.{path}', NULL)"


WITH_LINES = f"""{WITH},
fields AS (
    SELECT line_id, make_timestamp(epoch_us(received_at)) AS received_at, payload, body,
           {_string_or_null("_id")} AS doc_id, {_string_or_null('"@timestamp"')} AS written,
           {_string_or_null("beat.hostname")} AS hostname, {_string_or_null("metricset.name")} AS metricset,
           {_string_or_null("service.aim_of_use")} AS aim_of_use, [{_FEATURE_VALUES}] AS raw
    FROM (SELECT *, try_cast(payload AS JSON) AS body FROM metric_feed)),
lines AS (
    SELECT *, if(regexp_full_match(written, '{_ISO_TIMESTAMP_PATTERN}'),
                 make_timestamp(epoch_us(try_cast(written AS TIMESTAMPTZ))), NULL) AS ts,
           ts::DATE AS index_day,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
                WHEN coalesce(doc_id, '') = '' THEN 'no_id'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN {_HAS_TYPE_MISMATCH} THEN 'bad_value' END AS reason
    FROM fields),
last_lines AS (SELECT DISTINCT ON (doc_id) * FROM lines WHERE reason IS NULL ORDER BY line_id DESC)
"""

INGEST_FEED = f"""{WITH_LINES}
SELECT doc_id, index_day, ts, hostname, metricset, aim_of_use, raw AS feature_values FROM last_lines
"""

QUARANTINE_FEED = f"""{WITH_LINES}
SELECT line_id, received_at, reason, payload FROM lines WHERE reason IS NOT NULL
"""

MERGE_FEED = f"""{WITH_LINES},
merged AS (
    SELECT doc_id, if(doc_id IN (SELECT doc_id FROM docs), 'replaced', 'inserted') AS action,
           index_day, ts, hostname, metricset, raw
    FROM last_lines
    UNION ALL
    SELECT doc_id, 'kept', index_day, ts, hostname, metricset, raw
    FROM docs ANTI JOIN last_lines USING (doc_id))
SELECT * EXCLUDE (raw, finite), len(finite)::INT AS n_values, list_sum(finite) AS value_sum
FROM (SELECT *, [value FOR value IN raw IF isfinite(value)] AS finite FROM merged)
"""

STREAM_INGEST_FEED = f"""{WITH_LINES}
SELECT DISTINCT ON (doc_id)
       doc_id, line_id, index_day, ts, hostname, metricset, list_count(raw)::INT AS n_values
FROM lines WHERE reason IS NULL ORDER BY line_id
"""

_SCORE_COLUMNS = ", ".join(f"{name.lower()}_score" for name in FEATURE_SETS)

TRANSFER_STORES = f"""{WITH},
handed(store, day, hostname, ts, raw) AS (
    SELECT 'metrics', index_day, hostname, ts, raw FROM docs
    UNION ALL
    SELECT 'scores', run_day, hostname, ts, [{_SCORE_COLUMNS}] FROM stored),
places AS (
    SELECT store, day, hostname, place, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) FILTER (isfinite(value)) AS n_finite,
           count(*) FILTER (NOT isfinite(value)) AS n_non_finite,
           coalesce(sum(abs(value)) FILTER (isfinite(value)), 0) AS total
    FROM (SELECT *, unnest(raw) AS value, generate_subscripts(raw, 1) AS place FROM handed)
    GROUP BY ALL)
SELECT store, day, hostname, n_rows, first_ts, last_ts, sum(n_finite)::BIGINT AS n_finite,
       sum(n_non_finite)::BIGINT AS n_non_finite, list(total ORDER BY place) AS abs_sums
FROM places GROUP BY ALL
"""
