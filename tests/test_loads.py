"""Tests for incremental loads: the latest record wins and older quarantined lines are not rescanned."""

from __future__ import annotations

import json

import pytest

from fleetlens.plans.ingestion import (
    enqueue_corrections,
    ingest_feed,
    merge_corrections,
    quarantine_feed,
)
from fleetlens.sources import schemas
from fleetlens.sources.documents import (
    DocumentStore,
    correction_table,
    quarantine_table,
)
from tests.builders import at, make_df
from tests.support import counting_work, rows


def make_feed_batch(spark, start_line_id: int, **hosts: str):
    """Build one feed line per `doc_id=hostname` argument, numbered from `start_line_id`."""

    def make_line(line_id: int, doc_id: str) -> dict:
        beat = {"hostname": hosts[doc_id]}
        payload = {"_id": doc_id, "@timestamp": "2025-03-12T00:00Z", "beat": beat}
        return {
            "line_id": line_id,
            "received_at": at("00:00"),
            "payload": json.dumps(payload),
        }

    return make_df(
        spark,
        [make_line(*entry) for entry in enumerate(hosts, start_line_id)],
        schemas.FEED,
    )


@pytest.fixture
def quarantine(spark, tmp_path):
    return quarantine_table(spark, f"{tmp_path}/quarantine")


def test_later_record_supersedes_pending_correction(spark, tmp_path, quarantine):
    store = DocumentStore(spark, f"{tmp_path}/documents")
    corrections = correction_table(spark, f"{tmp_path}/corrections")
    initial_df = make_feed_batch(spark, 10, reverted="old", corrected="old")
    ingest_feed(initial_df, store, quarantine, corrections)
    enqueue_corrections(
        make_feed_batch(spark, 20, reverted="new", corrected="new", held="old"),
        corrections,
    )
    for batch_df in (
        make_feed_batch(spark, 30, reverted="old", held="new"),
        initial_df,
    ):
        ingest_feed(batch_df, store, quarantine, corrections)
    n_pending = corrections.read().count()
    merge_corrections(corrections, store)
    assert rows(store.read(), "doc_id", "hostname") == [
        ("corrected", "new"),
        ("held", "new"),
        ("reverted", "old"),
    ]
    assert n_pending == 5


def test_load_scans_quarantine_only_within_its_line_id_range(spark, quarantine):
    def make_malformed_feed(start: int, end: int):
        # Synthetic feed lines with malformed JSON payloads.
        columns = (
            "id AS line_id",
            "timestamp_seconds(id) AS received_at",
            "'{' AS payload",
        )
        return spark.range(start, end).selectExpr(*columns)

    quarantine_feed(make_malformed_feed(0, 5000), quarantine)
    quarantine_feed(make_malformed_feed(5000, 5010), quarantine)
    with counting_work(spark) as metrics:
        quarantine_feed(make_malformed_feed(5005, 5020), quarantine)
    assert metrics["rows"] < 200
    assert rows(quarantine.read(), "line_id") == [(n,) for n in range(5020)]
