"""Queries that score metrics with the saved models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import as_utc, minute_of, scoring_start, utc_date
from fleetlens.operators.feed import keep_latest_documents, parse_feed
from fleetlens.operators.samples import (
    restore_document_columns,
    filter_lookback,
    select_features,
)
from fleetlens.operators.scaler import apply_scaler
from fleetlens.operators.scoring import (
    combine_scores,
    current_versions,
    scorable_samples,
    score_all_sets,
    to_score_documents,
)
from fleetlens.operators.series import SERIES_KEYS
from fleetlens.plans import refinement, rescoring, scoring, transfer
from fleetlens.queries.snapshot import NOW, Snapshot
from fleetlens.reports import alerts, detection, incidents, models, quality
from fleetlens.scale.scratch import scratch_path, stage
from fleetlens.sources import schemas
from fleetlens.sources.place import Place


def score_fleet(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the five-minute scoring job on copies of the stores and return its score documents."""
    snapshot = Snapshot(spark, data_dir)
    stores = snapshot.stores(models=True, scores=True, alerts=True)
    return scoring.score_fleet(snapshot.documents, stores, now).documents


def alert_fleet(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Write the five-minute run's alerts to copies of both alert stores and read them back."""
    snapshot = Snapshot(spark, data_dir)
    new_alerts = scoring.alert_fleet(
        snapshot.documents, snapshot.stores(models=True, alerts=True), now
    )
    return new_alerts.select(
        "store",
        "hostname",
        "feature",
        "sample_id",
        "sample_ts",
        "status",
        "score",
        "datetime",
    )


def deliver_plain_alerts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Append the five-minute run's alerts to five-column copies of both stores and return all rows."""
    snapshot = Snapshot(spark, data_dir)
    root = scratch_path(spark, "plain")
    targets = {name: Place(f"{root}/{name}") for name in ("main", "mirror")}
    for name, target in targets.items():
        target.write(snapshot.table(f"alerts_{name}"))
    new_alerts = scoring.recent_alerts(snapshot.documents, snapshot.models, now).rows
    transfer.deliver_plain_alerts(new_alerts, targets, now, receipts=f"{root}/receipts")
    main, mirror = (target.read(spark, schemas.ALERTS) for target in targets.values())
    return main.selectExpr("'main' AS store", "*").union(
        mirror.selectExpr("'mirror'", "*")
    )


def run_report(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Report the outcome of the five-minute run for each active host and feature set."""
    snapshot = Snapshot(spark, data_dir)
    recent_documents = filter_lookback(snapshot.documents, scoring_start(now))
    hosts = snapshot.hosts(now)
    samples = stage(select_features(recent_documents))
    scorable = scorable_samples(samples, snapshot.models, hosts)
    return quality.run_report(hosts, samples, snapshot.models, scorable)


def catch_up_scores(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Backfill gaps from the last 30 days in a copy of the score store and return the new rows."""
    snapshot = Snapshot(spark, data_dir)
    stores = snapshot.stores(models=True, scores=True)
    return scoring.catch_up_scores(snapshot.documents, stores, now)


def rescore_changed_minutes(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score the stored documents into a new table, then rescore the minutes changed by the feed."""
    snapshot = Snapshot(spark, data_dir)
    documents = snapshot.documents
    saved_models = snapshot.models
    store = snapshot.stores().scores
    minute_scores = combine_scores(
        score_all_sets(documents, saved_models, mark_latest=True)
    )
    store.append(to_score_documents(minute_scores, utc_date("ts")))
    updates = stage(keep_latest_documents(stage(parse_feed(snapshot.feed))))
    return rescoring.rescore_changed_minutes(
        updates, documents, saved_models, store, as_utc(now).date()
    )


def rescore_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every historical sample with the current models."""
    snapshot = Snapshot(spark, data_dir)
    return score_all_sets(snapshot.documents, snapshot.models).select(
        *SERIES_KEYS,
        "sample_id",
        minute_of("ts").alias("minute"),
        "raw_score",
        "score",
        "label",
    )


def scale_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each document's features using the scaler statistics of its latest model."""
    snapshot = Snapshot(spark, data_dir)
    scalers = current_versions(snapshot.models, "feature_names", "means", "scales")
    scaled = apply_scaler(select_features(snapshot.documents), scalers)
    return restore_document_columns(
        scaled.select("sample_id", *SERIES_KEYS, "trained_at", "scaled")
    )


def recalibrate_offsets(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Recalibrate score offsets in a copy of the model store using the last 30 days of data."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.stores(models=True).models
    return refinement.recalibrate_offsets(snapshot.documents, store, now)


def compare_model_versions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compare scores from each metricset's latest and previous models over the last 30 days."""
    snapshot = Snapshot(spark, data_dir)
    return models.compare_model_versions(
        snapshot.recent_documents(now), snapshot.models
    )


def evaluate_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each metricset's latest model on incidents of 1, 3 and 6 standard deviations."""
    snapshot = Snapshot(spark, data_dir)
    return restore_document_columns(
        detection.evaluate_detection(snapshot.documents, snapshot.models)
    )


def explain_alerts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the three features farthest from baseline per alerting sample in the last 30 days."""
    snapshot = Snapshot(spark, data_dir)
    return alerts.explain_alerts(snapshot.recent_documents(now), snapshot.models)


def similar_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most similar earlier incidents fleet-wide for each minute with an ALL alert."""
    snapshot = Snapshot(spark, data_dir)
    detected_incidents = incidents.find_incidents(snapshot.documents, snapshot.models)
    return incidents.similar_incidents(detected_incidents)
