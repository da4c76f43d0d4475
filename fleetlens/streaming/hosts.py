"""Per-host tables maintained by streaming queries. State size is proportional to fleet size.

Nearly every host reports in every micro-batch, so each one publishes a full snapshot of the table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.times import timestamp_literal, scoring_start
from fleetlens.operators.samples import filter_series, select_features
from fleetlens.operators.scaler import feature_statistics
from fleetlens.registry import HEARTBEAT
from fleetlens.streaming.outputs import LatestTable
from fleetlens.streaming.runner import Runner

_HEARTBEAT_SCHEMA = (
    "hostname string, n_heartbeats bigint, first_seen timestamp, last_seen timestamp, "
    "aim_of_use string"
)
_STATISTICS_SCHEMA = (
    "hostname string, feature string, n bigint, mean double, scale double"
)


def _start_snapshot_query(
    df: DataFrame, runner: Runner, table: LatestTable
) -> StreamingQuery:
    return runner.start(
        df, lambda snapshot_df, _: table.publish(snapshot_df), "complete"
    )


def heartbeat_table(
    spark: SparkSession, path: str, view: str | None = None
) -> LatestTable:
    """Return the table of each host's first and last heartbeat and latest reported environment."""
    return LatestTable(spark, path, _HEARTBEAT_SCHEMA, view)


def stream_host_heartbeat(
    documents: DataFrame, runner: Runner, hosts: LatestTable
) -> StreamingQuery:
    """Maintain the host table from uptime documents, using arrival time rather than host clocks."""
    env_sort_key = "if(aim_of_use IS NULL, NULL, struct(received_at, doc_id))"
    heartbeat_summary_df = (
        filter_series(documents, metricset=HEARTBEAT)
        .filter("hostname IS NOT NULL")
        .groupBy("hostname")
        .agg(
            count("*").alias("n_heartbeats"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            expr(f"max_by(aim_of_use, {env_sort_key}) AS aim_of_use"),
        )
    )
    return _start_snapshot_query(heartbeat_summary_df, runner, hosts)


def mark_silent(hosts: DataFrame, now: datetime) -> DataFrame:
    """Add `is_silent`: whether a host's last heartbeat is older than the scoring lookback."""
    return hosts.withColumn(
        "is_silent", col("last_seen") < timestamp_literal(scoring_start(now))
    )


def statistics_table(
    spark: SparkSession, path: str, view: str | None = None
) -> LatestTable:
    """Return the table of count, mean and scale per host and metric."""
    return LatestTable(spark, path, _STATISTICS_SCHEMA, view)


def stream_running_scalers(
    documents: DataFrame, runner: Runner, statistics: LatestTable
) -> StreamingQuery:
    """Update scaler statistics incrementally between training runs, without rereading documents."""
    return _start_snapshot_query(
        feature_statistics(select_features(documents)), runner, statistics
    )
