"""Queries on stored alerts: dashboards, metric context, and maintenance of the two stores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlens.functions.times import training_start
from fleetlens.plans import reconciliation
from fleetlens.queries.snapshot import NOW, Snapshot
from fleetlens.reports import alert_groups, alerts
from fleetlens.scale.scratch import stage
from fleetlens.sources import alerts as alert_stores

_SAMPLE_COLUMNS = ("sample_id", "sample_ts")


def admin_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: datetime = training_start(NOW),
    end: datetime = NOW,
) -> DataFrame:
    """Return all alerts in a time range, by default the last 30 days, numbered newest first."""
    return alerts.alert_history(Snapshot(spark, data_dir).alerts, start, end)


def top_alerting_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by alert count for each day."""
    return alerts.top_alerting_hosts(Snapshot(spark, data_dir).alerts)


def alerts_without_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts with no matching score document, which the server dashboard cannot show."""
    snapshot = Snapshot(spark, data_dir)
    return alerts.alerts_without_scores(snapshot.alerts, snapshot.scores)


def alert_metric_context(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the last 30 days of alerts, each with its host's latest metrics as of the alert."""
    snapshot = Snapshot(spark, data_dir)
    return alerts.alert_metric_context(
        snapshot.alerts, snapshot.documents, training_start(now)
    )


def alert_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of hosts that repeatedly alert in the same five-minute window."""
    return alert_groups.alert_host_groups(Snapshot(spark, data_dir).alerts)


def purge_alerts(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Delete alerts older than 120 days from copies of both stores, and return the rest."""
    stores = Snapshot(spark, data_dir).stores(alerts=True).alerts
    alert_stores.purge_alerts(stores, now)
    return alert_stores.read_alerts(stores).drop(*_SAMPLE_COLUMNS)


def compare_alert_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts whose row counts differ between the two stores."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.compare_alert_stores(
        snapshot.alerts, snapshot.table("alerts_mirror")
    )


def repair_alert_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile copies of both stores and return their rows, marking backfilled ones `copied`."""
    stores = Snapshot(spark, data_dir).stores(alerts=True).alerts
    before = stage(alert_stores.read_alerts(stores).drop(*_SAMPLE_COLUMNS))
    reconciliation.repair_alert_stores(stores["main"], stores["mirror"])
    after = alert_stores.read_alerts(stores).drop(*_SAMPLE_COLUMNS)
    existing = after.intersectAll(before).withColumn("copied", lit(False))
    return existing.union(after.exceptAll(before).withColumn("copied", lit(True)))
