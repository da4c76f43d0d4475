"""Queries on stored score documents: charts, fleet health and store maintenance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from fleetlens.functions.times import as_utc, midnight, training_start
from fleetlens.operators.samples import select_features
from fleetlens.queries.snapshot import NOW, Snapshot
from fleetlens.reports import charts, health, quality, sketches
from fleetlens.scale.scratch import scratch_path
from fleetlens.sources.scores import ScoreExport


def host_dashboard(
    spark: SparkSession,
    data_dir: str,
    host: str = "template-vm",
    start: datetime = training_start(NOW),
    end: datetime = midnight(NOW.date()),
) -> DataFrame:
    """Return one host's stored scores and anomalies in a time range (30 full days by default)."""
    return charts.score_history(Snapshot(spark, data_dir).scores, host, start, end)


def score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score time series for every host's chart."""
    return charts.score_series(Snapshot(spark, data_dir).scores)


def anomaly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly markers for every host's chart."""
    return charts.anomaly_points(Snapshot(spark, data_dir).scores)


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per host and feature set for the chart legends."""
    return charts.anomaly_counts(Snapshot(spark, data_dir).scores)


def trailing_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's chart data for trailing 7-, 15- and 30-day windows."""
    return charts.trailing_views(Snapshot(spark, data_dir).scores)


def latest_host_status(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each host's worst score and its severity at the latest scored minute."""
    return health.latest_host_status(Snapshot(spark, data_dir).scores, now)


def hourly_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide scores by hour and feature set."""
    return health.hourly_score_rollup(Snapshot(spark, data_dir).scores)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive anomalous minutes into episodes."""
    return health.anomaly_episodes(Snapshot(spark, data_dir).scores)


def anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each combination of metricsets that are anomalous in the same minute."""
    return health.anomaly_patterns(Snapshot(spark, data_dir).scores)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of five candidate thresholds would have raised."""
    return health.threshold_sweep(Snapshot(spark, data_dir).scores)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower-tail score quantiles per week and feature set."""
    return sketches.approx_score_quantiles(Snapshot(spark, data_dir).scores)


def approx_anomalous_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct anomalous host counts over 7-, 15- and 30-day windows ending on each day."""
    return sketches.approx_anomalous_hosts(Snapshot(spark, data_dir).scores)


def export_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the score documents as JSON partitioned by day and read them back."""
    export = ScoreExport(spark, scratch_path(spark, "export"))
    export.publish(Snapshot(spark, data_dir).scores)
    return export.read()


def compact_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the score store, deduplicating by host and minute."""
    return Snapshot(spark, data_dir).stores(scores=True).scores.compact()


def purge_score_documents(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Purge run days older than 120 days from a copy of the store, counting rows before and after."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.stores(scores=True).scores
    store.purge(as_utc(now).date())
    before = snapshot.scores.groupBy("run_day").agg(
        count("*").alias("n_before"), count_distinct("hostname").alias("n_hosts")
    )
    after = store.read().groupBy("run_day").agg(count("*").alias("n_after"))
    return before.join(after, "run_day", "left").fillna(0)


def scoring_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a host reported metrics but has no scores."""
    snapshot = Snapshot(spark, data_dir)
    return quality.scoring_outages(select_features(snapshot.documents), snapshot.scores)
