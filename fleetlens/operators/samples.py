"""Transform nested metric documents into clean samples for model training."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_or,
    col,
    count,
    expr,
    max_by,
    posexplode_outer,
    struct,
)

from fleetlens.functions import features
from fleetlens.functions.times import (
    as_utc,
    daily_partition,
    timestamp_literal,
    minute_key,
)
from fleetlens.operators.series import SERIES_KEYS, Series
from fleetlens.registry import FEATURES, METRICSETS
from fleetlens.scale.hot_keys import hot_keys_from_sizes
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.scratch import stage
from fleetlens.scale.side_table import SideTable


def filter_series(
    documents: DataFrame,
    host: str | None = None,
    metricset: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Keep the documents that exactly match every given filter."""
    filters = {"hostname": host, "metricset": metricset, "aim_of_use": environment}
    for column, value in filters.items():
        if value is not None:
            documents = documents.filter(col(column) == value)
    return documents


def filter_lookback(
    documents: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Filter documents to [`start`, `end`), pruning daily indices outside that range.

    Without `end`, future-dated documents caused by clock skew are included.
    """
    day, ts = col("index_day"), col("ts")
    documents = documents.filter(
        (day >= as_utc(start).date()) & (ts >= timestamp_literal(start))
    )
    if end is None:
        return documents
    return documents.filter((day <= as_utc(end).date()) & (ts < timestamp_literal(end)))


def flatten_documents(
    documents: DataFrame, index_prefix: str = "metrics-"
) -> DataFrame:
    """Flatten each document into a row with one column per feature. Non-finite values become null."""
    return documents.select(
        "doc_id",
        "hostname",
        "metricset",
        "aim_of_use",
        "ts",
        minute_key("ts").alias("minute_key"),
        daily_partition(index_prefix, "index_day").alias("index_name"),
        *(
            features.finite_value(feature).alias(feature.flat_name)
            for feature in FEATURES
        ),
    )


def drop_resent_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents that differ only in id and arrival time; keep the earliest and add `n_copies`."""
    feature_columns = [
        expr(f"{feature.field} AS {feature.flat_name}") for feature in FEATURES
    ]
    first_arrival = F.min(struct("received_at", "doc_id")).alias("first")
    return (
        documents.groupBy("ts", "hostname", "metricset", "aim_of_use", *feature_columns)
        .agg(first_arrival, count("*").alias("n_copies"))
        .select("*", "first.*")
        .drop("first")
    )


def is_monitored() -> Column:
    """Check whether a document has a hostname and belongs to one of the five metricsets."""
    return col("hostname").isNotNull() & col("metricset").isin(*METRICSETS)


def select_features(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract one sample per monitored document.

    See `functions.features` for the `readings` and `present` columns. `extra_columns` are passed through.
    """
    samples = documents.filter(is_monitored()).select(
        "hostname",
        col("metricset").alias("feature_set"),
        col("doc_id").alias("sample_id"),
        "ts",
        features.metricset_values().alias("readings"),
        *extra_columns,
    )
    samples = samples.withColumn("readings", features.as_readings("readings"))
    return samples.withColumn("present", features.present_features_mask())


def stage_samples(samples: DataFrame, **extra_aggs: Column) -> SideTable:
    """Stage samples, estimating row size from their strings and readings plus 64 bytes of overhead."""
    row_bytes = expr(
        "octet_length(concat_ws('', hostname, sample_id)) + 8 * size(readings) + 64"
    )
    return SideTable.weigh(samples, row_bytes, **extra_aggs)


def explode_finite_values(samples: DataFrame, *columns: str) -> DataFrame:
    """Explode `readings` into one (`slot`, `value`) row per non-null reading."""
    exploded = samples.select(
        *columns, posexplode_outer("readings").alias("slot", "value")
    )
    return exploded.filter(col("value").isNotNull())


def filter_usable_samples(
    samples: DataFrame, requirements: SideTable, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Join samples to their series' `requirements` row and keep those with all `needed` features."""
    joined = lookup_join(samples, requirements, keys, "sample_id")
    return joined.filter(features.has_required_features()).drop("needed")


def count_complete_samples(
    samples: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each series' required-feature bitmask (`needed`) and its number of complete samples.

    A series requires only the features it reports at least once, so a host without huge pages
    drops that feature rather than its samples. A sample is complete if it has every required
    feature. Series with no complete samples are omitted.
    """
    return (
        samples.groupBy(*keys, "present")
        .count()
        .groupBy(*keys)
        .agg(
            bit_or("present").alias("needed"),
            F.max("present").alias("fullest"),
            max_by("count", "present").alias("n_samples"),
        )
        .filter("fullest = needed AND needed != 0")
        .drop("fullest")
    )


def drop_incomplete(samples: DataFrame, hosts: DataFrame | None = None) -> Series:
    """Keep complete samples, optionally restricted to `hosts`, and add each series' `n_samples`.

    The host filter is applied to the small counts table, so the samples only need one join.
    """
    counts = count_complete_samples(samples)
    if hosts is not None:
        counts = counts.join(hosts, "hostname", "left_semi")
    sizes = SideTable.measure(counts, n_samples=F.max("n_samples"))
    return Series(
        filter_usable_samples(samples, sizes),
        hot_keys_from_sizes(sizes, ["hostname"], "n_samples"),
    )


def build_complete_series(
    documents: DataFrame, hosts: DataFrame | None = None
) -> Series:
    """Return the complete samples of the five metricsets, reading the documents' 28 features once."""
    return drop_incomplete(stage(select_features(documents)), hosts)


def add_feature_columns(samples: DataFrame) -> DataFrame:
    """Add `feature_names` and `features`: the names and values of the non-null readings."""
    return samples.withColumns(
        {
            "feature_names": features.present_feature_names(),
            "features": array_compact("readings"),
        }
    )


def restore_document_columns(samples: DataFrame) -> DataFrame:
    """Rename the columns of metricset samples back to their document column names."""
    return samples.withColumnsRenamed(
        {"sample_id": "doc_id", "feature_set": "metricset"}
    )
