"""Aggregate an alert stream into live windowed counts and user notifications."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.functions.times import floor_time
from fleetlens.streaming.outputs import SettlingTable
from fleetlens.streaming.runner import Runner, to_watermark_delay

FIVE_MINUTES = timedelta(minutes=5)

_AGGREGATE_FIELDS = "n_alerts bigint, min_score double"
_AGGREGATE_SCHEMA = (
    f"hostname string, feature string, micros bigint, {_AGGREGATE_FIELDS}"
)
_NOTIFIED_SCHEMA = f"{_AGGREGATE_SCHEMA}, is_over boolean"
_NOTIFICATION_SCHEMA = (
    f"hostname string, feature string, notified_at timestamp, {_AGGREGATE_FIELDS}"
)
_WINDOW_KEYS = ("window_start", "feature")
_WINDOW_SCHEMA = "window_start timestamp, feature string, n_alerts bigint, n_hosts bigint, min_score double"


def _preaggregate_alerts(alerts: DataFrame, event_time: Column) -> DataFrame:
    """Pre-aggregate alerts by host, feature set and `event_time` within each task.

    Spark's deduplication and arbitrary stateful operators shuffle raw rows. This adds the map-side
    aggregation they lack, so that an alert storm on one host does not overload a task.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = ["hostname", "feature", "micros"]
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            aggregated = groups.aggregate([([], "count_all"), ("score", "min")])
            yield from aggregated.select([*keys, "count_all", "score_min"]).to_batches()

    timestamped_df = alerts.where("datetime IS NOT NULL").withColumn(
        "micros", unix_micros(event_time)
    )
    return timestamped_df.select("hostname", "feature", "micros", "score").mapInArrow(
        aggregate_batches, _AGGREGATE_SCHEMA
    )


def window_table(spark: SparkSession, path: str, checkpoint: str) -> SettlingTable:
    """Return the table of fleet-wide alert aggregates per time window and feature set."""

    def get_open_windows(state_df: DataFrame) -> DataFrame:
        return state_df.toDF(*_WINDOW_KEYS, "n_alerts", "n_hosts", "min_score")

    return SettlingTable(
        spark,
        path,
        checkpoint,
        _WINDOW_SCHEMA,
        _WINDOW_KEYS,
        "window_start",
        get_open_windows,
    )


def stream_alert_windows(
    alerts: DataFrame,
    runner: Runner,
    windows: SettlingTable,
    length: timedelta = FIVE_MINUTES,
) -> StreamingQuery:
    """Count alerts and distinct hosts per window. The table's `read` includes open windows.

    Streaming does not support exact distinct counts, so each host's first alert in a window is fed
    into the same aggregation a second time, as a row that counts the host.
    """
    preaggregated_df = (
        _preaggregate_alerts(
            alerts, floor_time("datetime", int(length.total_seconds()))
        )
        .withColumn("window_start", timestamp_micros("micros"))
        .withWatermark("window_start", to_watermark_delay(length + runner.disorder))
    )
    distinct_hosts_df = preaggregated_df.select(
        *_WINDOW_KEYS, "hostname"
    ).dropDuplicates()
    counts_df = (
        preaggregated_df.drop("hostname")
        .unionByName(distinct_hosts_df, allowMissingColumns=True)
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.sum("n_alerts").alias("n_alerts"),
            count("hostname").alias("n_hosts"),
            F.min("min_score").alias("min_score"),
        )
    )
    return windows.fill(counts_df, runner)


def notification_table(
    spark: SparkSession, path: str, checkpoint: str
) -> SettlingTable:
    """Return the table of notifications, each with the count and minimum score of its alerts."""

    def get_open_notifications(state_df: DataFrame) -> DataFrame:
        return _to_notifications(state_df.select("hostname", "feature", "groupState.*"))

    keys = ["hostname", "feature", "notified_at"]
    return SettlingTable(
        spark,
        path,
        checkpoint,
        _NOTIFICATION_SCHEMA,
        keys,
        "notified_at",
        get_open_notifications,
    )


def _to_notifications(aggregates_df: DataFrame) -> DataFrame:
    return aggregates_df.withColumn("notified_at", timestamp_micros("micros")).drop(
        "micros"
    )


def stream_alert_suppression(
    alerts: DataFrame,
    runner: Runner,
    notices: SettlingTable,
    quiet: timedelta = FIVE_MINUTES,
) -> StreamingQuery:
    """Emit at most one notification per host and feature set within the `quiet` period.

    An alert not covered by a notification opens one immediately. Suppressed alerts update its count
    but never extend it. The state holds one open notification per host and feature set, which is
    visible through the table's `read` and is written to its files once closed. Suppression is
    sequential, so a task holds all of a key's distinct timestamps for one micro-batch in memory.
    """
    quiet_micros = max(quiet // timedelta(microseconds=1), 1)

    def update_notifications(
        key: tuple[str, str], chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Treat the open notification as one pre-aggregated alert; out-of-order alerts merge into it.
        opened_at = state.get[0] if state.exists else None
        timelines = (
            [_Timeline(*(np.array([value]) for value in state.get))]
            if state.exists
            else []
        )
        for chunk in chunks:
            chunk_timeline = _Timeline(
                chunk.micros.clip(lower=opened_at), chunk.n_alerts, chunk.min_score
            )
            timelines = [_Timeline.merged([*timelines, chunk_timeline])]
        notifications = timelines[0].covered_by_notices(quiet_micros)
        if state.hasTimedOut:
            state.remove()
        else:
            state.update(tuple(column[-1].item() for column in notifications))
            expires_at_ms = (int(notifications.micros[-1]) + quiet_micros) // 1000
            state.setTimeoutTimestamp(
                max(expires_at_ms, state.getCurrentWatermarkMs()) + 1
            )
        is_closed = state.hasTimedOut | (
            notifications.micros < notifications.micros[-1]
        )
        columns = {
            "hostname": key[0],
            "feature": key[1],
            **notifications._asdict(),
            "is_over": is_closed,
        }
        yield pd.DataFrame(columns)

    state_schema = f"micros bigint, {_AGGREGATE_FIELDS}"
    timeout = GroupStateTimeout.EventTimeTimeout
    closed_df = (
        _preaggregate_alerts(alerts, col("datetime"))
        .withColumn("raised_at", timestamp_micros("micros"))
        .withWatermark("raised_at", to_watermark_delay(quiet + runner.disorder))
        .groupBy("hostname", "feature")
        .applyInPandasWithState(
            update_notifications, _NOTIFIED_SCHEMA, state_schema, "append", timeout
        )
        .where("is_over")
    )
    return notices.fill(_to_notifications(closed_df), runner)


class _Timeline(NamedTuple):
    """Time-ordered alert aggregates, bounded by a micro-batch's distinct timestamps, not alerts."""

    micros: np.ndarray
    n_alerts: np.ndarray
    min_score: np.ndarray

    @classmethod
    def merged(cls, timelines: list[_Timeline]) -> _Timeline:
        columns = [np.concatenate(column) for column in zip(*timelines)]
        sort_indices = columns[0].argsort()
        sorted_timeline = cls(*(column[sort_indices] for column in columns))
        return sorted_timeline.pooled_from(
            np.unique(sorted_timeline.micros, return_index=True)[1]
        )

    def covered_by_notices(self, quiet: int) -> _Timeline:
        """Aggregate to one entry per notification, looping once per notification, not per alert."""
        start_indices, index = [], 0
        while index < len(self.micros):
            start_indices.append(index)
            index = self.micros.searchsorted(self.micros[index] + quiet)
        return self.pooled_from(np.array(start_indices))

    def pooled_from(self, start_indices: np.ndarray) -> _Timeline:
        return _Timeline(
            self.micros[start_indices],
            np.add.reduceat(self.n_alerts, start_indices),
            np.minimum.reduceat(self.min_score, start_indices),
        )
