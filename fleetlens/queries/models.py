"""Queries on baseline statistics and saved models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from fleetlens.functions.times import as_utc, training_days
from fleetlens.operators import clipping
from fleetlens.operators.align import with_all_set
from fleetlens.operators.samples import build_complete_series, select_features
from fleetlens.operators.scaler import feature_statistics
from fleetlens.operators.scoring import VERSION_KEYS
from fleetlens.operators.series import SERIES_KEYS, Series
from fleetlens.queries.snapshot import HISTORY_START, NOW, Snapshot
from fleetlens.reports import baselines, models, peers, trees
from fleetlens.sources.models import with_superseded_at


def fit_scalers(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Fit 30-day standard scalers, returning one row per host, feature set and feature."""
    series = with_all_set(
        build_complete_series(Snapshot(spark, data_dir).recent_documents(now))
    )
    position = row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("slot")) - 1
    return feature_statistics(series.samples).select(
        *SERIES_KEYS,
        "feature",
        position.alias("position"),
        "n",
        "mean",
        "scale",
        "is_constant",
    )


def scalers_by_run(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute each host's scaler statistics as of each scheduled training run."""
    run_days = training_days(HISTORY_START.date(), as_utc(now).date())
    return baselines.scalers_by_run(Snapshot(spark, data_dir).documents, run_days)


def clipped_scalers(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute the sigma-clipped 30-day mean and standard deviation per host and feature."""
    series = Series.of(select_features(Snapshot(spark, data_dir).recent_documents(now)))
    clipped = clipping.clipped_scalers(series)
    return clipped.select(
        "hostname", "feature", "n", "n_kept", "n_rounds", "mean", "scale"
    )


def cluster_hosts(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Group active hosts into at most eight clusters by their metric profiles."""
    snapshot = Snapshot(spark, data_dir)
    profiles = peers.host_profiles(snapshot.recent_documents(now), snapshot.hosts(now))
    return peers.cluster_hosts(profiles)


def upsert_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert saved training runs sequentially into an empty store and describe the current models."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.stores().models
    store.write_runs(snapshot.models)
    return models.describe_models(store.versions()).select(
        *SERIES_KEYS,
        "trained_at",
        "previous_trained_at",
        "feature_names",
        "means",
        "scales",
        "score_offset",
        "n_trees",
        "n_nodes",
    )


def retire_models(
    spark: SparkSession, data_dir: str, cutoff: datetime = NOW
) -> DataFrame:
    """Delete superseded models from a copy of the store, counting nodes before and after."""
    snapshot = Snapshot(spark, data_dir)
    join_keys = list(VERSION_KEYS)
    store = snapshot.stores(models=True).models
    store.retire(cutoff)
    before = snapshot.models.select(
        *join_keys, models.n_nodes().alias("n_nodes_before")
    )
    after = store.versions().select(*join_keys, models.n_nodes().alias("n_nodes_after"))
    node_counts = (
        with_superseded_at(snapshot.models)
        .join(before, join_keys)
        .join(after, join_keys, "left")
    )
    return node_counts.fillna({"n_nodes_after": 0})


def model_coverage(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report model status (fresh, stale, missing or orphaned) per host and feature set."""
    snapshot = Snapshot(spark, data_dir)
    return models.model_coverage(snapshot.hosts(now), snapshot.models, now)


def forest_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize split counts and threshold ranges per feature for each current forest."""
    return trees.forest_feature_usage(Snapshot(spark, data_dir).models)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the baseline of its current model."""
    snapshot = Snapshot(spark, data_dir)
    return models.feature_drift(snapshot.documents, snapshot.models)
