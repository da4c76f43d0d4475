"""Discover the hosts to monitor. The host list stays a DataFrame regardless of fleet size."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, count, desc, row_number

from fleetlens.functions.times import as_utc
from fleetlens.policy import WORKLIST_HOSTS
from fleetlens.registry import HEARTBEAT, PRODUCTION
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.side_table import SideTable


def is_heartbeat(environment: str = PRODUCTION) -> Column:
    """Check whether a document is a heartbeat from `environment`, using exact string matches."""
    return (col("metricset") == HEARTBEAT) & (col("aim_of_use") == environment)


def filter_heartbeats(
    documents: DataFrame, now: datetime, environment: str = PRODUCTION
) -> DataFrame:
    """Return the non-null `hostname` of each heartbeat in the daily index for `now`."""
    is_today = col("index_day") == as_utc(now).date()
    return (
        documents.filter(is_today & is_heartbeat(environment))
        .select("hostname")
        .dropna()
    )


def active_hosts(
    documents: DataFrame, now: datetime, environment: str = PRODUCTION
) -> DataFrame:
    """Return the hosts with heartbeats in the daily index for `now`, and their heartbeat counts."""
    heartbeats = filter_heartbeats(documents, now, environment)
    return heartbeats.groupBy("hostname").agg(count("*").alias("n_documents"))


def restrict_to_hosts(documents: DataFrame, hosts: DataFrame) -> DataFrame:
    """Filter documents to the given hosts, regardless of each document's environment."""
    hostnames = SideTable.measure(hosts.select("hostname"))
    return lookup_join(documents, hostnames, ["hostname"], "doc_id", "left_semi")


def _host_rank_order() -> list[Column]:
    return [desc("n_documents"), asc("hostname")]


def top_hosts(hosts: DataFrame, limit: int = WORKLIST_HOSTS) -> DataFrame:
    """Return the `limit` hosts with the most documents, breaking ties by hostname."""
    return hosts.orderBy(*_host_rank_order()).limit(limit)


def rank_hosts(hosts: DataFrame, limit: int = WORKLIST_HOSTS) -> DataFrame:
    """Return the top hosts with `position`, `list_size` and `n_active` (the count before the limit).

    The window is unpartitioned, but it processes at most `limit` rows.
    """
    rank_window = Window.orderBy(*_host_rank_order())
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return top_hosts(hosts, limit).select(
        "hostname",
        "n_documents",
        row_number().over(rank_window).alias("position"),
        count("*").over(unbounded_window).cast("int").alias("list_size"),
        hosts.select(count("*")).scalar().alias("n_active"),
    )
