"""Column names and expressions for scores. Lower scores are more anomalous."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, lit

from fleetlens.registry import FEATURE_SETS

ANOMALY, NORMAL = -1, 1

SCORE_COLUMN_BY_SET = {name: f"{name.lower()}_score" for name in FEATURE_SETS}
LABEL_COLUMN_BY_SET = {name: f"{name.lower()}_label" for name in FEATURE_SETS}
SCORE_COLUMNS = tuple(
    names[name]
    for name in FEATURE_SETS
    for names in (SCORE_COLUMN_BY_SET, LABEL_COLUMN_BY_SET)
)


def label(score: str) -> Column:
    """Return -1 (anomaly) for a negative score, otherwise 1 (normal)."""
    return expr(f"if({score} < 0, {ANOMALY}, {NORMAL})")


def unpivot_feature_sets(*fields: str) -> Column:
    """Generator: unpivot columns named like cpu_<field> into one row per `feature_set`."""
    structs = (
        f"struct('{name}' AS feature_set, "
        + ", ".join(f"{name.lower()}_{field} AS {field}" for field in fields)
        + ")"
        for name in FEATURE_SETS
    )
    return expr(f"inline(array({', '.join(structs)}))")


def explode_feature_set_names() -> Column:
    """Generator: explode the six feature set names into a `feature_set` column."""
    return explode(lit(list(FEATURE_SETS))).alias("feature_set")
