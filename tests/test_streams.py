"""Tests for the streaming jobs: ordering, time semantics, restarts and mid-batch failures."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from fleetlens.scale.files import TempDirectory
from fleetlens.sources import schemas
from fleetlens.sources.documents import DocumentStore, quarantine_table
from fleetlens.sources.stores import Stores
from fleetlens.streaming import alerts, hosts, ingestion
from fleetlens.streaming.replay import Replay
from fleetlens.streaming.runner import (
    Runner,
    await_termination,
    read_state,
    read_stream,
)
from tests.builders import (
    make_alert,
    at,
    make_document,
    make_df,
    models,
    naive_timestamp,
    report,
    make_host_models,
)
from tests.support import (
    read_table_directly,
    rows,
    stopped_at,
    expect_interrupted_write,
)


def interrupt_before_commit(when: Callable[[], object] = lambda: True):
    """Interrupt a micro-batch at scratch directory cleanup, its last step before Spark commits."""
    return stopped_at(
        TempDirectory,
        "remove",
        when=lambda temp_dir: "/scope-" in temp_dir.path and when(),
    )


@pytest.fixture
def runner(tmp_path) -> Runner:
    return Runner(f"{tmp_path}/c", drain=True)


@pytest.fixture
def deliveries(spark, tmp_path, runner):
    """Return a factory for functions that append input rows and restart a job to process them."""

    def make_processor(job, schema: str = schemas.DOCUMENTS):
        def process_rows(*new_rows: dict):
            if new_rows:
                make_df(spark, new_rows, schema).coalesce(2).write.parquet(
                    f"{tmp_path}/inbox", "append"
                )
            query = job(read_stream(spark, f"{tmp_path}/inbox", schema), runner)
            await_termination(query)
            return query

        return process_rows

    return make_processor


@pytest.fixture
def stores(spark, tmp_path) -> Stores:
    stores = Stores.under(spark, str(tmp_path))
    stores.models.write_models(
        models(
            spark, [m for host in ("a", "fast", "off") for m in make_host_models(host)]
        )
    )
    return stores


@pytest.fixture
def watched(spark, stores) -> dict:
    active_hosts_df = make_df(
        spark, [{"hostname": "a"}, {"hostname": "fast"}], "hostname string"
    )
    return {"hosts": lambda: active_hosts_df, "stores": stores}


def make_feed_row(line_id: int, doc_id: str | None, received_at: str = "00:00") -> dict:
    payload = {
        "_id": doc_id,
        "@timestamp": "2020-01-01T00:00Z",
        "beat": {"hostname": f"h{line_id}"},
    }
    return {
        "line_id": line_id,
        "received_at": at(received_at),
        "payload": json.dumps(payload),
    }


@pytest.fixture
def loaded(spark, tmp_path) -> dict:
    return {
        "store": DocumentStore(spark, f"{tmp_path}/d"),
        "quarantine": quarantine_table(spark, f"{tmp_path}/q"),
        "ledger": ingestion.delivery_ledger(spark, f"{tmp_path}/ledger"),
    }


def test_deduplication_keeps_first_record_across_restarts(deliveries, loaded):
    process_rows = deliveries(
        partial(ingestion.stream_ingest_feed, **loaded), schemas.FEED
    )
    with expect_interrupted_write("ledger"):
        process_rows(
            make_feed_row(2, "x"), make_feed_row(1, "x"), make_feed_row(3, None)
        )
    process_rows(make_feed_row(4, "x", "00:30"), make_feed_row(5, "y", "00:30"))
    process_rows(make_feed_row(6, "x", "09:00"))
    assert rows(loaded["store"].read(), "doc_id", "hostname") == [
        ("x", "h1"),
        ("y", "h5"),
    ]
    assert rows(loaded["ledger"].read(), "doc_id", "line_id") == [("x", 1), ("y", 5)]
    assert rows(loaded["quarantine"].read(), "line_id") == [(3,)]


def test_heartbeats_use_arrival_time_and_keep_latest_non_null_environment(
    spark, tmp_path, deliveries
):
    table = hosts.heartbeat_table(spark, f"{tmp_path}/hosts")
    process_rows = deliveries(partial(hosts.stream_host_heartbeat, hosts=table))
    earlier_ts = "2025-03-11 23:57:59"
    process_rows(
        make_document("a", "uptime", earlier_ts, env="TEST"),
        make_document("quiet", "uptime", "2025-03-14", received=earlier_ts, env=None),
    )
    with expect_interrupted_write("hosts"):
        process_rows(
            make_document(
                "a", "uptime", "2025-01-01", received="2025-03-11 23:58", env=None
            )
        )
    process_rows()
    host_status_df = hosts.mark_silent(table.read(), at("00:03:30"))
    assert rows(
        host_status_df, "hostname", "n_heartbeats", "aim_of_use", "is_silent"
    ) == [
        ("a", 2, "TEST", False),
        ("quiet", 1, None, True),
    ]


def test_heartbeat_table_and_view_have_one_row_per_host_after_restarts(
    spark, tmp_path, deliveries
):
    for n_runs in (1, 2, 3):
        table = hosts.heartbeat_table(spark, f"{tmp_path}/hosts", view="heartbeats")
        deliveries(partial(hosts.stream_host_heartbeat, hosts=table))(
            make_document("a", "uptime", "00:00")
        )
        for heartbeats_df in (
            read_table_directly(table.table),
            spark.table("heartbeats"),
        ):
            assert rows(heartbeats_df, "hostname", "n_heartbeats") == [("a", n_runs)]


def test_running_scalers_match_batch_result_for_large_low_variance_values(
    spark, tmp_path, deliveries
):
    table = hosts.statistics_table(spark, f"{tmp_path}/statistics")
    process_rows = deliveries(partial(hosts.stream_running_scalers, statistics=table))
    docs = [
        make_document("a", "memory", "00:00", [10**15 + n % 3, None, None])
        for n in range(20)
    ]
    process_rows(*docs[:7])
    with expect_interrupted_write("statistics"):
        process_rows(*docs[7:])
    process_rows()
    assert rows(table.read(), "n", "scale") == [
        (20, pytest.approx(np.std(np.arange(20) % 3), rel=1e-9))
    ]


def test_window_counts_distinct_hosts_across_micro_batches(
    spark, tmp_path, deliveries, runner, caplog
):
    windows = alerts.window_table(spark, f"{tmp_path}/windows", runner.checkpoint)
    process_rows = deliveries(
        partial(alerts.stream_alert_windows, windows=windows), schemas.ALERTS
    )
    process_rows(
        make_alert("a", "00:00"), make_alert("a", "00:00"), make_alert("a", None)
    )
    with interrupt_before_commit():
        process_rows(
            make_alert("a", "00:04"),
            make_alert("b", "00:04:59.9", score=-0.4),
            make_alert("a", "00:05"),
        )
    process_rows(make_alert("c", "2025-03-01"))
    assert rows(windows.read()) == [
        (naive_timestamp("00:00"), "cpu", 4, 2, -0.4),
        (naive_timestamp("00:05"), "cpu", 1, 1, -0.2),
    ]
    assert "too late to count" in caplog.text


@pytest.mark.parametrize("n_deliveries", [1, 4])
def test_suppressed_alerts_do_not_extend_suppression_regardless_of_batching(
    spark, tmp_path, n_deliveries
):
    times = [
        "00:01",
        "00:01",
        "00:04",
        "00:05:59.999999",
        "00:06",
        "00:10",
        "00:12",
        None,
    ]
    alert_rows = [
        make_alert("a", time, score=-0.2 - n / 100) for n, time in enumerate(times)
    ] + [make_alert("a", "00:02", "ALL")]
    replay = Replay(
        make_df(spark, alert_rows, schemas.ALERTS),
        schemas.ALERTS,
        "datetime",
        n_deliveries,
    )
    notifications = alerts.notification_table(
        spark, f"{tmp_path}/notices", replay.runner.checkpoint
    )
    replay.run(partial(alerts.stream_alert_suppression, notices=notifications))
    assert rows(notifications.read().drop("hostname")) == [
        ("ALL", naive_timestamp("00:02"), 1, -0.2),
        ("cpu", naive_timestamp("00:01"), 4, -0.23),
        ("cpu", naive_timestamp("00:06"), 2, -0.25),
        ("cpu", naive_timestamp("00:12"), 1, -0.26),
    ]
    notifications.settle()
    assert (
        read_table_directly(notifications.final).count()
        == notifications.read().count()
        == 4
    )


def test_expired_notifications_are_evicted_from_state(
    spark, tmp_path, deliveries, runner
):
    notifications = alerts.notification_table(
        spark, f"{tmp_path}/notices", runner.checkpoint
    )
    process_rows = deliveries(
        partial(alerts.stream_alert_suppression, notices=notifications), schemas.ALERTS
    )
    process_rows(
        *(make_alert(f"h{n}", "00:00") for n in range(9)), make_alert("a", "01:00")
    )
    query = process_rows(make_alert("a", "01:01"))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert rows(notifications.read(), "n_alerts") == [(1,)] * 9 + [(2,)]


def test_table_rejects_stream_with_mismatched_checkpoint(spark, tmp_path, deliveries):
    windows = alerts.window_table(spark, f"{tmp_path}/windows", f"{tmp_path}/elsewhere")
    process_rows = deliveries(
        partial(alerts.stream_alert_windows, windows=windows), schemas.ALERTS
    )
    with pytest.raises(ValueError, match="elsewhere"):
        process_rows(make_alert("a", "00:00"))


def test_read_state_rejects_duplicate_field_names(spark, deliveries, runner):
    def start_max_query(stream_df, runner):
        aggregated_df = stream_df.groupBy("feature").agg(
            F.max("score"), F.max(-col("score"))
        )
        return runner.start(
            aggregated_df, lambda batch_df, _: batch_df.collect(), "complete"
        )

    deliveries(start_max_query, schemas.ALERTS)(make_alert("a", "00:00"))
    with pytest.raises(ValueError, match="ambiguous"):
        read_state(spark, runner.checkpoint)
