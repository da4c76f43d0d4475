"""Explicit schemas for all tables. Schema inference is never used."""

from __future__ import annotations

from fleetlens.functions.scores import LABEL_COLUMN_BY_SET, SCORE_COLUMN_BY_SET
from fleetlens.registry import FEATURE_SETS, FIELDS


def _build_struct_type(fields: dict[str, str]) -> str:
    """Build the DDL for a nested struct from a mapping of dotted field paths to SQL types."""
    if "" in fields:
        return fields[""]
    nested: dict[str, dict[str, str]] = {}
    for path, sql_type in fields.items():
        name, _, subpath = path.partition(".")
        nested.setdefault(name, {})[subpath] = sql_type
    return f"struct<{', '.join(f'`{n}`: {_build_struct_type(children)}' for n, children in nested.items())}>"


SYSTEM = _build_struct_type(
    {
        path.removeprefix("system."): sql_type
        for fields in FIELDS.values()
        for path, sql_type in fields.items()
    }
)

DOCUMENTS = (
    "doc_id string, index_day date, ts timestamp, received_at timestamp, "
    f"hostname string, metricset string, aim_of_use string, system {SYSTEM}"
)

FEED = "line_id bigint, received_at timestamp, payload string"

QUARANTINE = "line_id bigint, received_at timestamp, reason string, payload string"

TREES = (
    "array<struct<feature: array<int>, threshold: array<double>, "
    "left_child: array<int>, right_child: array<int>, n_rows: array<int>>>"
)

MODELS = (
    "hostname string, feature_set string, trained_at timestamp, feature_names array<string>, "
    "means array<double>, scales array<double>, sample_size int, contamination double, "
    f"score_offset double, trees {TREES}"
)

SCORE_DOCUMENTS = "hostname string, ts timestamp, run_day date, " + ", ".join(
    f"{SCORE_COLUMN_BY_SET[name]} double, {LABEL_COLUMN_BY_SET[name]} int"
    for name in FEATURE_SETS
)

ALERTS = "hostname string, feature string, status int, score double, datetime timestamp"
