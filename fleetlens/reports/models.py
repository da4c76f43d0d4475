"""Audits of saved models: coverage, version comparison and feature drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    expr,
    lead,
    lit,
    row_number,
    size,
    when,
)

from fleetlens.functions import features
from fleetlens.functions.scores import explode_feature_set_names
from fleetlens.functions.times import (
    as_utc,
    timestamp_literal,
    previous_training_run,
    utc_date,
)
from fleetlens.operators.samples import select_features
from fleetlens.operators.scoring import (
    VERSION_KEYS,
    attach_models,
    current_versions,
    measure_versions,
    load_model_versions,
    score_samples,
)
from fleetlens.operators.series import SERIES_KEYS, Series
from fleetlens.registry import METRICSETS
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.side_table import SideTable


def n_nodes() -> Column:
    """Return the total node count across a model's trees."""
    return expr("aggregate(trees.feature, 0L, (n, nodes) -> n + size(nodes))")


def describe_models(models: DataFrame) -> DataFrame:
    """Summarize the latest model for each host and feature set.

    Replaces the trees with tree and node counts, and adds the previous version's training time.
    """
    models_with_sizes = models.withColumns(
        {"n_trees": size("trees.feature"), "n_nodes": n_nodes()}
    )
    newest_first = Window.partitionBy(*SERIES_KEYS).orderBy(desc("trained_at"))
    return (
        models_with_sizes.drop("trees")
        .withColumn("previous_trained_at", lead("trained_at").over(newest_first))
        .withColumn("age", row_number().over(newest_first))
        .filter("age = 1")
        .drop("age")
    )


def model_coverage(hosts: DataFrame, models: DataFrame, now: datetime) -> DataFrame:
    """Return the `status` of each saved or expected model: orphan, missing, stale or fresh.

    A model is stale if the previous scheduled run did not retrain it, and an orphan if its host is
    not in `hosts`.
    """
    expected = hosts.select(
        "hostname", explode_feature_set_names(), lit(True).alias("is_active")
    )
    saved = models.groupBy(*SERIES_KEYS).agg(F.max("trained_at").alias("trained_at"))
    trained_at = col("trained_at")
    status = (
        when(col("is_active").isNull(), "orphan")
        .when(trained_at.isNull(), "missing")
        .when(trained_at < timestamp_literal(previous_training_run(now)), "stale")
        .otherwise("fresh")
    )
    age_days = datediff(lit(as_utc(now).date()), utc_date(trained_at))
    joined = expected.join(saved, list(SERIES_KEYS), "full")
    return joined.select(
        *SERIES_KEYS, "trained_at", age_days.alias("age_days"), status.alias("status")
    )


def compare_model_versions(documents: DataFrame, models: DataFrame) -> DataFrame:
    """Compare scores from each metricset's latest and previous models on the same documents."""
    latest_versions = measure_versions(current_versions(models))
    superseded_models = models.join(
        latest_versions.hinted(), list(VERSION_KEYS), "left_anti"
    )
    series, previous_models = attach_models(
        select_features(documents), superseded_models
    )
    previous_scores = score_samples(
        series, previous_models, keep=("sample_id", "readings")
    )
    retrained_versions = latest_versions.narrow(
        lambda df: df.join(previous_models, list(SERIES_KEYS), "left_semi")
    )
    paired_scores = score_samples(
        Series(previous_scores.withColumnRenamed("score", "old_score"), series.hot),
        load_model_versions(models, retrained_versions),
        keep=("old_score",),
    )
    return paired_scores.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n"),
        expr("count_if(old_score < 0) AS n_flagged_old"),
        expr("count_if(score < 0) AS n_flagged_new"),
        expr("count_if((old_score < 0) != (score < 0)) AS n_flips"),
        expr("avg(abs(score - old_score)) AS mean_abs_change"),
    )


def feature_drift(documents: DataFrame, models: DataFrame) -> DataFrame:
    """Measure each metric's drift from its model's baseline since training, using z-scores."""
    metricset_models = models.filter(col("feature_set").isin(*METRICSETS))
    latest_versions = current_versions(
        metricset_models, "feature_names", "means", "scales"
    )
    scalers = SideTable.measure(
        latest_versions.withColumn("slots", features.feature_slots())
    )
    drift = (
        lookup_join(select_features(documents), scalers, SERIES_KEYS, "sample_id")
        .filter("ts >= trained_at")
        .selectExpr("*", "posexplode(slots) AS (place, slot)")
        .selectExpr(
            *SERIES_KEYS,
            "place",
            "(get(readings, slot) - means[place]) / scales[place] AS z",
        )
        .groupBy(*SERIES_KEYS, "place")
        .agg(
            count("z").alias("n"),
            expr("count_if(abs(z) > 3) AS n_beyond_3"),
            avg("z").alias("mean_z"),
            expr("sqrt(avg(z * z)) AS rms_z"),
        )
    )
    return (
        scalers.rows.selectExpr(
            *SERIES_KEYS, "posexplode(feature_names) AS (place, feature)"
        )
        .join(drift, [*SERIES_KEYS, "place"], "left")
        .fillna(0, ["n", "n_beyond_3"])
        .select(
            "hostname", "feature", "feature_set", "n", "n_beyond_3", "mean_z", "rms_z"
        )
    )
