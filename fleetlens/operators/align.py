"""Align each host's five metricsets by minute to form a sixth feature set, ALL."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, last, lead, struct, xxhash64

from fleetlens.functions.arrow import with_columns
from fleetlens.functions.times import minute_of
from fleetlens.operators.series import TIME_ORDER, Series, extend_schema
from fleetlens.registry import ALL, METRICSETS
from fleetlens.scale.copies import salted_join
from fleetlens.scale.hot_keys import find_hot_keys
from fleetlens.scale.limits import repartition_across_cores
from fleetlens.scale.side_table import SideTable

HOST_MINUTE_KEYS = ("minute", "hostname")

_SAMPLE_COLUMNS = ("feature_set", "sample_id", "ts", "readings", "present")
_MEMBER_STRUCT_SQL = "struct(sample_id, readings, present)"


def latest_sample_value(feature_set: str, value_sql: str) -> Column:
    """Return an aggregate of `value_sql` for the latest sample of `feature_set`, by time and then id."""
    return expr(
        f"max_by({value_sql}, if(feature_set = '{feature_set}', struct(ts, sample_id), NULL))"
    )


def _member_fields(field: str) -> list[str]:
    return [f"{name}.{field}" for name in METRICSETS]


def _all_sample_columns() -> list[str]:
    """Return the SQL expressions that build an ALL sample from a row with one struct per metricset."""
    return [
        f"'{ALL}' AS feature_set",
        f"concat_ws('|', {', '.join(_member_fields('sample_id'))}) AS sample_id",
        "minute AS ts",
        f"concat({', '.join(_member_fields('readings'))}) AS readings",
        f"{' | '.join(_member_fields('present'))} AS present",
    ]


def aggregate_complete_minutes(samples: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per host and `minute` that has all five metricsets, with the latest sample of each.

    Uses a single aggregation and no join, so skewed minutes are partially aggregated before the
    shuffle and streaming input is supported. `extra_aggs` adds named aggregates over each minute.
    """
    if "minute" not in samples.columns:
        samples = samples.withColumn("minute", minute_of("ts"))
    minutes = samples.groupBy(*HOST_MINUTE_KEYS).agg(
        *(
            latest_sample_value(name, _MEMBER_STRUCT_SQL).alias(name)
            for name in METRICSETS
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return minutes.dropna(subset=list(METRICSETS))


def align_metricsets(samples: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Build each complete minute's ALL sample from its metricsets' raw readings, not their scores."""
    return aggregate_complete_minutes(samples, **extra_aggs).selectExpr(
        "hostname", *_all_sample_columns(), *extra_aggs
    )


def explode_minute_samples(minutes: DataFrame) -> DataFrame:
    """Explode each `aggregate_complete_minutes` row into the six samples its score document uses."""
    member_columns = [
        [
            f"'{name}' AS feature_set",
            f"{name}.sample_id",
            "minute AS ts",
            f"{name}.readings",
            f"{name}.present",
        ]
        for name in METRICSETS
    ]
    sample_structs = ", ".join(
        f"struct({', '.join(fields)})"
        for fields in [*member_columns, _all_sample_columns()]
    )
    return minutes.selectExpr("hostname", f"inline(array({sample_structs}))")


def with_all_set(series: Series) -> Series:
    """Add ALL to the five metricsets in a single scan. An ALL series is never longer than its members."""
    sample_struct, all_struct = (
        f"struct({', '.join(fields)})"
        for fields in (_SAMPLE_COLUMNS, _all_sample_columns())
    )
    explode_sql = f"inline(if(completes_minute, array({sample_struct}, {all_struct}), array({sample_struct})))"
    return series.transform(
        lambda _: _with_running_latest_samples(series).selectExpr(
            "hostname", explode_sql
        )
    )


def all_samples(series: Series) -> DataFrame:
    """Return only the ALL samples of `with_all_set`; the batch equivalent of `align_metricsets`."""
    return (
        _with_running_latest_samples(series)
        .filter("completes_minute")
        .selectExpr("hostname", *_all_sample_columns())
    )


def _with_running_latest_samples(series: Series) -> DataFrame:
    """Add the running latest sample of each metricset within each host and minute.

    `completes_minute` flags the last sample of a minute that has all five metricsets. Rows are
    sorted only after their single shuffle and are never collected into a list.
    """
    samples = series.samples.select(
        "hostname", *_SAMPLE_COLUMNS, minute_of("ts").alias("minute")
    )
    partition_keys = list(HOST_MINUTE_KEYS)
    if has_skewed_minute(series):
        schema = extend_schema(samples, samples.columns, "leads boolean")
        flagged = samples.mapInArrow(_mark_latest, schema)
        samples = flagged.withColumn("apart", expr("if(leads, NULL, sample_id)"))
        partition_keys.append("apart")
    window = Window.partitionBy(*partition_keys).orderBy(*TIME_ORDER)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = {
        name: expr(f"if(feature_set = '{name}', {_MEMBER_STRUCT_SQL}, NULL)")
        for name in METRICSETS
    }
    latest_columns = (
        last(member, True).over(running_window).alias(name)
        for name, member in members.items()
    )
    with_latest = samples.select(
        "*", *latest_columns, lead("ts").over(window).alias("next_ts")
    )
    has_all_metricsets = " AND ".join(f"{name} IS NOT NULL" for name in METRICSETS)
    return with_latest.withColumn(
        "completes_minute", expr(f"next_ts IS NULL AND {has_all_metricsets}")
    )


def has_skewed_minute(series: Series) -> bool:
    """Return whether any minute of a series has too many rows for one task. Checks only hot series.

    Most hot series are long without having a skewed minute. Flagging their latest samples would
    send every sample through Python and prevent Spark from pushing host filters below the shuffle,
    so each filtered query would align the whole fleet.
    """
    if not (hot_keys := series.hot):
        return False
    hot_samples = salted_join(
        hot_keys.narrow(series.samples),
        hot_keys.shards,
        hot_keys.keys,
        "sample_id",
        "left_semi",
    )
    with_minute = hot_samples.withColumn("minute", minute_of("ts"))
    return find_hot_keys(with_minute, [*HOST_MINUTE_KEYS, "feature_set"]) is not None


def _mark_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set `leads` on the latest sample per host, minute and feature set within each batch.

    Only these can be part of an ALL sample, so the rest of a skewed minute can go to any partition.
    """
    keys = [*HOST_MINUTE_KEYS, "feature_set"]
    for samples in map(pa.table, batches):
        row_indices = np.arange(len(samples))
        indexed = samples.select([*keys, *TIME_ORDER]).append_column(
            "place", pa.array(row_indices)
        )
        sorted_samples = indexed.sort_by([(name, "ascending") for name in TIME_ORDER])
        latest = sorted_samples.group_by(keys, use_threads=False).aggregate(
            [("place", "last")]
        )
        is_latest = np.isin(row_indices, latest["place_last"].to_numpy())
        yield from with_columns(samples, {"leads": is_latest}).to_batches()


def align_every_combination(samples: DataFrame) -> DataFrame:
    """Build ALL samples from the Cartesian product of the metricsets within each host and minute.

    Two cpu and three memory samples in a minute produce six rows, so this is meant for inspecting
    individual hosts; `reports.quality.alignment_audit` reports the size in advance. The intermediate
    result is repartitioned before each join so that a skewed minute does not fan out in one task.
    """
    members = SideTable.measure(
        samples.select(
            "hostname",
            minute_of("ts").alias("minute"),
            "feature_set",
            struct("sample_id", "readings", "present").alias("member"),
        )
    )

    def select_metricset(name: str) -> SideTable:
        return members.narrow(
            lambda df: df.filter(col("feature_set") == name).select(
                *HOST_MINUTE_KEYS, col("member").alias(name)
            )
        )

    combined = select_metricset(METRICSETS[0]).rows
    for n_joined, name in enumerate(METRICSETS[1:], start=1):
        keyed = combined.withColumn(
            "pick", xxhash64(*_member_fields("sample_id")[:n_joined])
        )
        repartitioned = repartition_across_cores(keyed, "pick")
        combined = salted_join(
            repartitioned, select_metricset(name), HOST_MINUTE_KEYS, "pick"
        )
    return combined.selectExpr("hostname", *_all_sample_columns())
