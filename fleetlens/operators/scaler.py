"""Standard scaling with per-series statistics: z = (value - mean) / scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fleetlens.functions import features, moments
from fleetlens.operators.samples import explode_finite_values, filter_usable_samples
from fleetlens.operators.series import SERIES_KEYS
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.side_table import SideTable


def feature_statistics(
    samples: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute `n`, `mean`, `scale` and `is_constant` for each series and feature that has readings."""
    return (
        explode_finite_values(samples, *keys)
        .groupBy(*keys, "slot")
        .agg(
            count("*").alias("n"),
            moments.mean_of("value").alias("mean"),
            moments.scale_of("value").alias("scale"),
            expr("min(value) = max(value) AS is_constant"),
        )
        .withColumn("feature", features.feature_at("slot"))
    )


def fit_scaler(samples: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Fit one scaler (`feature_names`, `means`, `scales`, `n_train`) per series of complete samples."""
    sorted_stats = expr(
        "sort_array(collect_list(struct(slot, feature, mean, scale))) AS ordered"
    )
    return (
        feature_statistics(samples, keys)
        .groupBy(*keys)
        .agg(sorted_stats, F.max("n").alias("n_train"))
        .selectExpr(
            *keys,
            "ordered.feature AS feature_names",
            "ordered.mean AS means",
            "ordered.scale AS scales",
            "n_train",
        )
    )


def apply_scaler(samples: DataFrame, scalers: DataFrame) -> DataFrame:
    """Join each sample to its series' scaler, and add `slots` and the `scaled` values.

    Both follow the order of the scaler's `feature_names`. Samples missing any of them are dropped.
    """
    with_slots = scalers.withColumns(
        {"needed": features.required_features_mask(), "slots": features.feature_slots()}
    )
    scaled_sql = (
        "transform(slots, (slot, i) -> (get(readings, slot) - means[i]) / scales[i])"
    )
    return filter_usable_samples(samples, SideTable.measure(with_slots)).withColumn(
        "scaled", expr(scaled_sql)
    )


def standardize(samples: DataFrame, scalers: SideTable) -> DataFrame:
    """Replace the `readings` of complete samples with z-scores, filling empty slots with 0."""
    indices_sql = "transform(sequence(0, array_max(slots)), n -> int(array_position(slots, n) - 1))"
    scalers_by_slot = scalers.narrow(
        lambda df: df.withColumn("slots", features.feature_slots()).selectExpr(
            *SERIES_KEYS,
            f"transform({indices_sql}, place -> get(means, place)) AS means",
            f"transform({indices_sql}, place -> get(scales, place)) AS scales",
        )
    )
    z_score_sql = "coalesce((value - get(means, slot)) / get(scales, slot), 0D)"
    return (
        lookup_join(samples, scalers_by_slot, SERIES_KEYS, "sample_id")
        .withColumn(
            "readings", expr(f"transform(readings, (value, slot) -> {z_score_sql})")
        )
        .drop("means", "scales")
    )
