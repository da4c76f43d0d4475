"""Numerically stable means and standard deviations for large values with low variance.

Rounding error in Spark's running moments scales with magnitude, which can hide a change of a few
bytes in a large free-memory value. Shift-invariant statistics can instead use offsets from a grid
point, provided all values round to the same point. Any narrow range fits one of two staggered
grids, and wide ranges need no shift. Everything is computed in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt, when

_GRID_SPACING = 2**22


def _round_to_grid_sql(value: str, grid_offset: float) -> str:
    return f"rint({value} / {_GRID_SPACING} + {grid_offset}D) * {_GRID_SPACING}"


def _shift_invariant_sql(agg_template: str, value: str) -> str:
    """Build SQL applying format string `agg_template` to `value`. Small values are not shifted."""
    min_sql = f"min({value})"
    max_sql = f"max({value})"
    cases = []
    for grid_offset in (0.0, 0.5):
        same_grid_point = f"{_round_to_grid_sql(min_sql, grid_offset)} = {_round_to_grid_sql(max_sql, grid_offset)}"
        shifted = f"if(abs({value}) > {_GRID_SPACING}, {value} - {_round_to_grid_sql(value, grid_offset)}, NULL)"
        cases.append(
            f"abs({min_sql}) > {2 * _GRID_SPACING} AND {same_grid_point} THEN {agg_template.format(shifted)}"
        )
    return f"CASE WHEN {' WHEN '.join(cases)} ELSE {agg_template.format(value)} END"


def mean_of(value: str) -> Column:
    """Aggregate: the mean, with no rounding error when all values are equal."""
    return expr(f"if(min({value}) = max({value}), min({value}), avg({value}))")


def mean_above_min(value: str) -> Column:
    """Aggregate: the mean minus the minimum."""
    return expr(_shift_invariant_sql("avg({0}) - min({0})", value))


def variance_of(value: str) -> Column:
    """Aggregate: the population variance."""
    return expr(_shift_invariant_sql("var_pop({})", value))


def scale_of(value: str) -> Column:
    """Aggregate: the population standard deviation, or exactly 1 when all values are equal."""
    return when(expr(f"min({value}) = max({value})"), 1.0).otherwise(
        sqrt(variance_of(value))
    )
