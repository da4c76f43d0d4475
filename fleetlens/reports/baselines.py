"""Track changes in each host's baseline across training runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, datediff, explode, expr, lit

from fleetlens.functions import features, moments
from fleetlens.functions.times import midnight, training_start, utc_date
from fleetlens.operators.samples import (
    filter_lookback,
    explode_finite_values,
    select_features,
)
from fleetlens.operators.series import SERIES_KEYS
from fleetlens.policy import TRAINING_DAYS


def scalers_by_run(documents: DataFrame, run_days: Sequence[date]) -> DataFrame:
    """Compute each feature's `n`, `mean` and `scale` over the 30 days before each run.

    Training windows overlap, so documents are pre-aggregated once into moments for each period
    between window boundaries, and only those aggregates are replicated per run. Sample
    completeness depends on the run, so the moments are also grouped by which features are present.
    """
    boundaries = sorted(
        {*run_days, *(training_start(midnight(day)).date() for day in run_days)}
    )
    samples = select_features(
        filter_lookback(documents, midnight(boundaries[0]), midnight(boundaries[-1]))
    )
    candidate_starts = (
        f"if(day >= DATE '{boundary}', DATE '{boundary}', NULL)"
        for boundary in boundaries
    )
    period_start = expr(f"greatest({', '.join(candidate_starts)})")
    by_period = samples.withColumn("day", utc_date("ts")).withColumn(
        "day", period_start
    )
    period_stats = (
        explode_finite_values(by_period, *SERIES_KEYS, "day", "present")
        .groupBy(*SERIES_KEYS, "day", "present", "slot")
        .agg(
            count("*").alias("n"),
            moments.mean_above_min("value").alias("excess"),
            moments.variance_of("value").alias("variance"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    run_keys = ["run_day", *SERIES_KEYS]
    complete_sample_stats = (
        period_stats.withColumn("run_day", explode(lit(list(run_days))))
        .filter(datediff("run_day", "day").between(1, TRAINING_DAYS))
        .withColumn("reported", bit_or("present").over(Window.partitionBy(*run_keys)))
        .filter("present = reported")
        .withColumn(
            "origin", F.min("lowest").over(Window.partitionBy(*run_keys, "slot"))
        )
        .withColumn("level", expr("lowest - origin + excess"))
    )
    is_constant_sql = "min(lowest) = max(highest)"
    shifted_mean_sql = "sum(n * level) / sum(n)"
    stddev_sql = f"sqrt(sum(n * (variance + level * level)) / sum(n) - pow({shifted_mean_sql}, 2))"
    feature = features.feature_at("slot").alias("feature")
    return (
        complete_sample_stats.groupBy(*run_keys, "slot")
        .agg(
            F.sum("n").alias("n"),
            expr(
                f"min(lowest) + if({is_constant_sql}, 0D, {shifted_mean_sql}) AS mean"
            ),
            expr(f"if({is_constant_sql}, 1D, {stddev_sql}) AS scale"),
        )
        .select("run_day", "hostname", feature, "n", "mean", "scale")
    )
