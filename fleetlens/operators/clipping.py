"""Sigma clipping for per-metric baselines that are robust to past incidents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fleetlens.functions import features, moments
from fleetlens.functions.arrow import to_matrix, with_columns
from fleetlens.operators.samples import explode_finite_values
from fleetlens.operators.series import Series, extend_schema
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.limits import repartition_across_cores
from fleetlens.scale.scratch import stage
from fleetlens.scale.side_table import SideTable

# Just over 3: one outlier among ten otherwise equal values lies at exactly 3 sigma, and rounding
# error must not determine whether it is clipped.
CLIP_SIGMAS = 3.000001

_RESULT_SCHEMA = (
    "slot int, n bigint, n_kept bigint, n_rounds int, mean double, scale double"
)


def clipped_scalers(
    series: Series, n_sigmas: float = CLIP_SIGMAS, max_cuts: int = 10
) -> DataFrame:
    """Compute the sigma-clipped `mean` and `scale` per series and feature.

    Each iteration permanently removes values more than `n_sigmas` standard deviations from the mean
    of the remaining values. Clipping stops when no outliers remain or after `max_cuts` iterations;
    `n_rounds` counts those that removed values. A regular series is clipped in a single task, while
    a hot series needs one aggregation per iteration.
    """
    keys = series.keys
    regular_samples = series.samples
    hot_samples = None
    if series.hot:
        regular_samples, hot_samples = series.hot.stage_apart(
            series.samples, "sample_id"
        )

    def clip_series(samples: pa.Table) -> pa.Table:
        columns = _clip_matrix(to_matrix(samples["readings"]), n_sigmas, max_cuts)
        return with_columns(
            samples.select(keys).take(np.zeros_like(columns["slot"])), columns
        )

    groups = repartition_across_cores(
        regular_samples.select(*keys, "readings"), *keys
    ).groupBy(*keys)
    clipped = groups.applyInArrow(
        clip_series, extend_schema(regular_samples, keys, _RESULT_SCHEMA)
    )
    if hot_samples is not None:
        clipped = clipped.unionByName(
            _clip_iteratively(hot_samples, keys, n_sigmas, max_cuts)
        )
    return clipped.withColumn("feature", features.feature_at("slot"))


def _clip_matrix(
    readings: np.ndarray, n_sigmas: float, max_cuts: int
) -> dict[str, np.ndarray]:
    slots = np.flatnonzero(np.isfinite(readings).any(axis=0))
    values = np.sort(readings[:, slots].T, axis=1)
    inlier_mask = np.isfinite(values)
    n = inlier_mask.sum(axis=1)
    n_rounds = np.zeros(len(slots), np.int32)
    for iteration in range(max_cuts + 1):
        min_values = values.min(axis=1, where=inlier_mask, initial=np.inf)
        is_constant = min_values == values.max(
            axis=1, where=inlier_mask, initial=-np.inf
        )
        shifted = values - min_values[:, None]
        mean = min_values + shifted.mean(axis=1, where=inlier_mask)
        scale = np.where(is_constant, 1.0, shifted.std(axis=1, where=inlier_mask))
        outlier_mask = inlier_mask & (
            np.abs(values - mean[:, None]) > n_sigmas * scale[:, None]
        )
        if iteration == max_cuts or not outlier_mask.any():
            break
        inlier_mask &= ~outlier_mask
        n_rounds += outlier_mask.any(axis=1)
    counts = {"slot": slots.astype(np.int32), "n": n, "n_kept": inlier_mask.sum(axis=1)}
    return {**counts, "n_rounds": n_rounds, "mean": mean, "scale": scale}


def _clip_iteratively(
    samples: DataFrame, keys: tuple[str, ...], n_sigmas: float, max_cuts: int
) -> DataFrame:
    """Sigma-clip with one distributed aggregation per iteration.

    The inliers always form a single interval, so the only state is one small row per feature.
    """
    feature_keys = [*keys, "slot"]
    values = stage(explode_finite_values(samples, *keys))
    aggregates = [
        count("*").alias("n_kept"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        moments.mean_of("value").alias("mean"),
        moments.scale_of("value").alias("scale"),
    ]
    initial_stats = values.groupBy(*feature_keys).agg(*aggregates)
    state = SideTable.measure(
        initial_stats.withColumns({"n": col("n_kept"), "n_rounds": lit(0)})
    )
    max_deviation = col("scale") * n_sigmas
    has_outliers = expr("greatest(highest - mean, mean - lowest)") > max_deviation
    is_inlier = expr("value BETWEEN lowest AND highest") & (
        expr("abs(value - mean)") <= max_deviation
    )
    for _ in range(max_cuts):
        if state.rows.filter(has_outliers).isEmpty():
            break
        unconverged = state.narrow(lambda df: df.filter(has_outliers))
        updated_stats = (
            lookup_join(values, unconverged, feature_keys, "value")
            .filter(is_inlier)
            .groupBy(*feature_keys, "n", (col("n_rounds") + 1).alias("n_rounds"))
            .agg(*aggregates)
        )
        state = SideTable.measure(
            state.rows.filter(~has_outliers).unionByName(updated_stats)
        )
    return state.rows.drop("lowest", "highest")
