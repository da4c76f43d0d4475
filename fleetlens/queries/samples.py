"""Queries that convert documents to samples and audit the data dropped in the process."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.functions.times import as_utc, minute_of
from fleetlens.operators import align, samples, series
from fleetlens.operators.hosts import rank_hosts
from fleetlens.operators.series import SERIES_KEYS, Series
from fleetlens.operators.smoothing import smooth_series
from fleetlens.plans.training import training_series
from fleetlens.queries.snapshot import HISTORY_START, NOW, Snapshot
from fleetlens.reports import quality, sketches
from fleetlens.scale.scratch import save_table, scratch_path


def _recent_series(spark: SparkSession, data_dir: str, now: datetime) -> Series:
    return samples.build_complete_series(
        Snapshot(spark, data_dir).recent_documents(now)
    )


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document into 28 numeric columns, with its minute key and daily index name."""
    return samples.flatten_documents(Snapshot(spark, data_dir).documents)


def drop_resent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents that agents resent under new IDs, keeping the first arrival."""
    deduplicated = samples.drop_resent_documents(Snapshot(spark, data_dir).documents)
    return deduplicated.select(
        "doc_id", "hostname", "metricset", "ts", "received_at", "n_copies"
    )


def host_worklist(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the day's top 10,000 production hosts, ranked by document count."""
    return rank_hosts(Snapshot(spark, data_dir).hosts(now))


def training_samples(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write the active hosts' cleaned 30-day feature vectors to a table and read it back."""
    clean_samples = training_series(Snapshot(spark, data_dir).documents, now).samples
    vectors = samples.restore_document_columns(
        samples.add_feature_columns(clean_samples)
    )
    table = vectors.withColumn("minute", minute_of("ts")).select(
        "doc_id", "hostname", "metricset", "ts", "minute", "feature_names", "features"
    )
    return save_table(table, scratch_path(spark, "training_samples"))


def cap_series(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the oldest 50,000 documents of each 30-day series, numbered in timestamp order."""
    recent_samples = samples.select_features(
        Snapshot(spark, data_dir).recent_documents(now)
    )
    capped = series.cap_series(
        Series.of(recent_samples.select(*SERIES_KEYS, "sample_id", "ts"))
    )
    return samples.restore_document_columns(capped).selectExpr(
        "doc_id",
        "hostname",
        "metricset",
        "ts",
        "int(position) position",
        "n_rows AS n_in_series",
    )


def subsample_series(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Take a uniform, deterministic subsample of up to 256 complete samples per 30-day series."""
    subsampled = series.subsample_series(_recent_series(spark, data_dir, now))
    return samples.restore_document_columns(
        subsampled.select(*SERIES_KEYS, "draw", "sample_id", "n_samples")
    )


def apply_per_series(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Apply exponential smoothing to each cleaned, time-ordered series."""
    smoothed = smooth_series(_recent_series(spark, data_dir, now))
    return samples.restore_document_columns(
        smoothed.select("sample_id", *SERIES_KEYS, "position", "smoothed")
    )


def align_metricsets(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build one ALL sample per host and complete minute over the last 30 days."""
    aligned = align.all_samples(_recent_series(spark, data_dir, now))
    return samples.add_feature_columns(aligned).select(
        "hostname", col("ts").alias("minute"), "sample_id", "feature_names", "features"
    )


def align_every_combination(
    spark: SparkSession, data_dir: str, host: str = "app1", now: datetime = NOW
) -> DataFrame:
    """Build one host's ALL samples by joining every sample in each minute, not just the latest."""
    documents = samples.filter_series(
        Snapshot(spark, data_dir).recent_documents(now), host
    )
    aligned = align.align_every_combination(
        samples.build_complete_series(documents).samples
    )
    return samples.add_feature_columns(aligned).select(
        "hostname", col("ts").alias("minute"), "sample_id", "features"
    )


def alignment_audit(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report how many minutes alignment drops per host and which metricsets are missing."""
    return quality.alignment_audit(_recent_series(spark, data_dir, now).samples)


def feature_completeness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Classify each host's features as complete, partial or absent over the last 30 days."""
    return quality.feature_completeness(Snapshot(spark, data_dir).recent_documents(now))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving documents, future-dated documents and ingestion delay per host."""
    return quality.late_arrivals(Snapshot(spark, data_dir).documents)


def fleet_changes(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """List the hosts that entered or left monitoring each day, excluding the first day of history."""
    second_day = HISTORY_START.date() + timedelta(days=1)
    today = as_utc(now).date()
    return quality.fleet_changes(Snapshot(spark, data_dir).documents, second_day, today)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide daily median and upper percentiles of each feature."""
    return sketches.approx_feature_quantiles(Snapshot(spark, data_dir).documents)
