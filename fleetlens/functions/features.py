"""Column expressions for document features.

A sample has two feature columns. `readings` is an array with one element per feature in its set,
null where the value is missing, NaN or infinite. `present` is a bitmask marking which of the 28
features have a reading, so checking a model's required features takes one integer comparison.

Wide expressions are generated as SQL strings, so each needs only one JVM call.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fleetlens.registry import (
    ALL,
    CONTAMINATION,
    FEATURES,
    FEATURES_BY_SET,
    METRICSETS,
    PATHS_BY_SET,
    Feature,
)

_FEATURE_BITS = {feature.path: 1 << index for index, feature in enumerate(FEATURES)}
_UNKNOWN_BIT = 1 << len(FEATURES)


def _case_by_set_sql(column: str, results: Mapping[str, str | int]) -> str:
    branches = " ".join(
        f"WHEN '{name}' THEN {result}" for name, result in results.items()
    )
    return f"CASE {column} {branches} END"


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _feature_paths_sql(feature_set: str) -> str:
    return _array_sql(f"'{path}'" for path in PATHS_BY_SET[feature_set])


def _is_finite_sql(value: str) -> str:
    return f"abs({value}) < double('Infinity')"


def _finite_or_null_sql(value: str) -> str:
    return f"if({_is_finite_sql(value)}, {value}, NULL)"


def _feature_values_sql(feature_set: str) -> str:
    return _array_sql(
        f"double({feature.field})" for feature in FEATURES_BY_SET[feature_set]
    )


def _metricset_values_sql() -> str:
    return _case_by_set_sql(
        "metricset", {name: _feature_values_sql(name) for name in METRICSETS}
    )


def _transform_metricset_values(lambda_body: str) -> Column:
    # Inlining a check for each feature makes the generated method too large for the JIT compiler.
    return expr(f"transform({_metricset_values_sql()}, value -> {lambda_body})")


def finite_value(feature: Feature) -> Column:
    """Return a feature's value, or null if it is missing, NaN or infinite."""
    is_integer = feature.sql_type == "bigint"
    return expr(
        f"double({feature.field})" if is_integer else _finite_or_null_sql(feature.field)
    )


def all_readings() -> Column:
    """Return a document's readings for all 28 features, regardless of its metricset."""
    return expr(
        f"transform({_feature_values_sql(ALL)}, value -> {_finite_or_null_sql('value')})"
    )


def reading_totals() -> Column:
    """Return the count and sum of non-null `all_readings` as a struct of `n` and `total`.

    Spark evaluates lambdas without codegen, so they are used only if the direct sum is not finite.
    """
    count_sql = " + ".join(f"int({feature.field} IS NOT NULL)" for feature in FEATURES)
    sum_sql = " + ".join(
        ["0D", *(f"coalesce(double({feature.field}), 0D)" for feature in FEATURES)]
    )
    finite_sql = (
        f"filter({_feature_values_sql(ALL)}, value -> {_is_finite_sql('value')})"
    )
    fallback_sql = f"size({finite_sql}) AS n, aggregate({finite_sql}, 0D, (total, x) -> total + x) AS total"
    return expr(
        f"if({_is_finite_sql(sum_sql)}, struct({count_sql} AS n, {sum_sql} AS total), struct({fallback_sql}))"
    )


def metricset_readings() -> Column:
    """Return the feature values for a document's metricset, with non-finite values set to null."""
    return _transform_metricset_values(_finite_or_null_sql("value"))


def metricset_values() -> Column:
    """Return the raw feature values for a document's metricset, including non-finite values."""
    return expr(_metricset_values_sql())


def as_readings(values_col: str) -> Column:
    """Replace non-finite values in a `metricset_values` column with null.

    Spark evaluates lambdas without codegen, so all-finite arrays skip the transform.
    """
    all_finite = " AND ".join(
        _is_finite_sql(f"array_{bound}({values_col})") for bound in ("min", "max")
    )
    return expr(
        f"if({all_finite}, {values_col}, transform({values_col}, value -> {_finite_or_null_sql('value')}))"
    )


def finite_flags() -> Column:
    """Return whether each feature in a document's metricset is finite, or null if missing."""
    return _transform_metricset_values(_is_finite_sql("value"))


def present_features_mask() -> Column:
    """Return the bitmask of features with non-null `readings` in a metricset sample."""
    max_features = max(len(FEATURES_BY_SET[name]) for name in METRICSETS)
    non_null_mask = " | ".join(
        f"if(get(readings, {i}) IS NULL, 0, {1 << i})" for i in range(max_features)
    )
    first_bit = _case_by_set_sql(
        "feature_set",
        {name: _FEATURE_BITS[PATHS_BY_SET[name][0]] for name in METRICSETS},
    )
    return expr(f"({non_null_mask}) * coalesce({first_bit}, 0)")


def required_features_mask() -> Column:
    """Return the bitmask of a model's `feature_names`. Unknown names set a bit no sample has."""
    map_entries = ", ".join(f"'{path}', {bit}" for path, bit in _FEATURE_BITS.items())
    bit = f"coalesce(try_element_at(map({map_entries}), name), {_UNKNOWN_BIT})"
    return expr(f"aggregate(feature_names, 0, (mask, name) -> mask | {bit})")


def has_required_features() -> Column:
    """Return whether a sample's `present` mask includes every bit in `needed`."""
    return expr("present & needed = needed")


def feature_slots() -> Column:
    """Return the 0-based index into `readings` for each of a model's `feature_names`."""
    paths = _case_by_set_sql(
        "feature_set", {name: _feature_paths_sql(name) for name in PATHS_BY_SET}
    )
    return expr(
        f"transform(feature_names, name -> int(array_position({paths}, name) - 1))"
    )


def feature_at(index: str) -> Column:
    """Return the path of the feature at `index` in the row's `feature_set`."""
    paths = _case_by_set_sql(
        "feature_set", {name: _feature_paths_sql(name) for name in PATHS_BY_SET}
    )
    return expr(f"({paths})[{index}]")


def present_feature_names() -> Column:
    """Return the paths of the features whose `present` bit is set, in order."""
    return expr(
        f"filter({_feature_paths_sql(ALL)}, (name, place) -> getbit(present, place) = 1)"
    )


def assign_contamination() -> Column:
    """Return the expected fraction of anomalies for the row's `feature_set`."""
    return expr(
        _case_by_set_sql(
            "feature_set", {name: f"{c}D" for name, c in CONTAMINATION.items()}
        )
    )
