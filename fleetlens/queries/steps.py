"""Expose intermediate job steps as DataFrames, to help debug why a host has no score."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import (
    timestamp_literal,
    minute_key,
    minute_timestamp,
    previous_training_run,
)
from fleetlens.operators import hosts, samples, scoring, series
from fleetlens.operators.series import SERIES_KEYS, Series
from fleetlens.queries.snapshot import NOW, Snapshot
from fleetlens.reports.quality import index_inventory
from fleetlens.scale.scratch import scratch_path
from fleetlens.sources import documents


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to daily indices, read them all back, and summarize each index."""
    path = scratch_path(spark, "documents")
    documents.DocumentStore(spark, path).table.append(
        Snapshot(spark, data_dir).documents
    )
    return index_inventory(documents.read_documents(spark, path))


def read_models(
    spark: SparkSession, data_dir: str, as_of: datetime = previous_training_run(NOW)
) -> DataFrame:
    """Read the models current at `as_of` (default: before the last run) from a store copy."""
    store = Snapshot(spark, data_dir).stores(models=True).models
    return store.read_models(as_of).drop("trees", "n_train", "n_flagged", "run_day")


def active_hosts(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return all hosts that are active at `now`, without applying the worklist limit."""
    return Snapshot(spark, data_dir).hosts(now)


def restrict_to_hosts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return all documents from active hosts, regardless of each document's environment."""
    snapshot = Snapshot(spark, data_dir)
    active_host_docs = hosts.restrict_to_hosts(snapshot.documents, snapshot.hosts(now))
    return active_host_docs.select(
        "doc_id", "hostname", "metricset", "aim_of_use", "ts"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored document's features before cleaning, with non-finite values as null."""
    selected = samples.select_features(Snapshot(spark, data_dir).documents)
    return samples.restore_document_columns(
        selected.select("sample_id", *SERIES_KEYS, "ts", "readings")
    )


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each series' samples in time order over the full history and add a minute key."""
    selected = samples.select_features(Snapshot(spark, data_dir).documents)
    ordered = series.order_series(
        Series.of(selected.select("sample_id", *SERIES_KEYS, "ts"))
    )
    keyed = ordered.select(
        "sample_id", *SERIES_KEYS, "position", minute_key("ts").alias("minute_key")
    )
    return samples.restore_document_columns(
        keyed.withColumn("minute", minute_timestamp("minute_key"))
    )


def attach_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable document with the model version that would score it."""
    snapshot = Snapshot(spark, data_dir)
    scorable = scoring.attach_models(
        samples.select_features(snapshot.documents), snapshot.models
    )
    return samples.restore_document_columns(
        scorable.series.samples.select("sample_id", *SERIES_KEYS, "trained_at")
    )


def combine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six scores per complete minute in the full history, using the current models."""
    snapshot = Snapshot(spark, data_dir)
    scores = scoring.score_all_sets(
        snapshot.documents, snapshot.models, mark_latest=True
    )
    return scoring.combine_scores(scores)


def detect_alerts(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the alerts that the current models would raise over the full history."""
    snapshot = Snapshot(spark, data_dir)
    scores = scoring.score_all_sets(snapshot.documents, snapshot.models)
    return scoring.detect_alerts(scores, timestamp_literal(now))
