"""Test that jobs that rewrite a table recover on restart after a crash at any file operation."""

from __future__ import annotations

import json
import shutil
from collections.abc import Callable
from datetime import date
from itertools import count
from pathlib import Path
from unittest import mock

import pytest

from fleetlens.plans.ingestion import ingest_feed, merge_corrections, merge_feed
from fleetlens.scale.files import Location
from fleetlens.scale.limits import STEP_FILES
from fleetlens.session import settings
from fleetlens.sources.alerts import FileAlertStore, purge_alerts
from fleetlens.sources.documents import (
    DocumentStore,
    correction_table,
    quarantine_table,
    read_documents,
)
from fleetlens.sources.editions import VersionSupersededError, PendingVersion
from fleetlens.sources.models import ModelStore
from tests import builders as build
from tests.builders import (
    make_alert,
    alerts,
    at,
    make_document,
    documents,
    feed,
    make_model,
    models,
)
from tests.support import (
    counting_work,
    killed_at,
    read_table_directly,
    rows,
    stopped_at,
)

NOW = at("00:03:30")


def make_payload(doc_id: str, host: str) -> str:
    body = {
        "_id": doc_id,
        "@timestamp": "2025-03-12T00:03Z",
        "beat": {"hostname": host},
    }
    return json.dumps(body)


def read_part_files(directory: Path) -> dict[Path, bytes]:
    return {
        path.relative_to(directory): path.read_bytes()
        for path in directory.rglob("part-*")
    }


def assert_recovers_from_crashes(
    tmp_path: Path, open_store: Callable, job: Callable, expected_df
) -> None:
    """Crash the job at each file operation in turn, on copies of `store`, and verify recovery.

    Each crashed state is copied to a new directory, so recovery cannot rely on in-memory state.
    """

    def read_stored_rows(directory: Path) -> list[tuple]:
        return rows(
            read_table_directly(open_store(f"{directory}/store").table),
            *expected_df.columns,
        )

    original_files = read_part_files(tmp_path / "store")
    rows_before = read_stored_rows(tmp_path)
    rows_after = rows(expected_df)
    for n in count():
        crashed_dir = tmp_path / f"stopped-{n}"
        resumed_dir = tmp_path / f"resumed-{n}"
        shutil.copytree(tmp_path / "store", crashed_dir / "store")
        with killed_at(n) as failed_ops:
            job(open_store(f"{crashed_dir}/store"))
        assert read_stored_rows(crashed_dir) in (
            (rows_before, rows_after) if failed_ops else (rows_after,)
        )
        shutil.copytree(crashed_dir, resumed_dir)
        job(open_store(f"{resumed_dir}/store"))
        assert read_stored_rows(resumed_dir) == rows_after
        assert read_part_files(resumed_dir / "store") == original_files
        assert (
            open_store(f"{resumed_dir}/store").table.path
            == f"{resumed_dir}/store.edition-1"
        )
        if not failed_ops:
            assert n > 5
            return


def test_merge_recovers_from_crash_at_any_file_operation(spark, tmp_path):
    unchanged_doc = make_document("h", "cpu", "2025-03-01", 1, "neighbor")
    existing_df = documents(
        spark, [make_document("h", "cpu", "2025-03-01", 1, "moved"), unchanged_doc]
    )
    DocumentStore(spark, f"{tmp_path}/store").table.append(existing_df)
    feed_df = feed(spark, [make_payload("moved", "g"), make_payload("new", "g")])
    upserted_docs = [
        make_document("g", None, "00:03", doc_id=doc_id) for doc_id in ("moved", "new")
    ]
    expected_df = documents(spark, [unchanged_doc, *upserted_docs])
    assert_recovers_from_crashes(
        tmp_path,
        lambda path: DocumentStore(spark, path),
        lambda store: merge_feed(feed_df, store),
        expected_df.select("doc_id", "index_day", "hostname"),
    )


def test_purge_recovers_from_crash_at_any_file_operation(spark, tmp_path):
    retained = [
        make_alert("a", time)
        for time in (None, "2024-11-12 00:03:30", "2024-11-12 00:03:30")
    ]
    expired = [
        make_alert("a", time) for time in ("2024-11-12 00:03:29.999999", "2024-10-01")
    ]
    FileAlertStore(spark, f"{tmp_path}/store").append(alerts(spark, retained + expired))
    assert_recovers_from_crashes(
        tmp_path,
        lambda path: FileAlertStore(spark, path),
        lambda store: purge_alerts({"main": store}, NOW),
        alerts(spark, retained),
    )


def test_model_retirement_recovers_from_crash_at_any_file_operation(spark, tmp_path):
    retained = [make_model("a", "load", "00:03:30"), make_model("b", "load")]
    superseded = [make_model("a", "load"), make_model("a", "load", "2025-03-05")]
    ModelStore(spark, f"{tmp_path}/store").write_models(
        models(spark, retained + superseded)
    )
    assert_recovers_from_crashes(
        tmp_path,
        lambda path: ModelStore(spark, path),
        lambda store: store.retire(NOW),
        models(spark, retained),
    )


@pytest.fixture
def five_days(spark, tmp_path):
    """Yield a store with one expired alert and five daily alerts, copied one partition per step."""
    store = FileAlertStore(spark, f"{tmp_path}/alerts")
    store.append(alerts(spark, [make_alert("old", "2024-01-01")]))
    store.append(
        alerts(spark, [make_alert("a", f"2025-03-0{day}") for day in range(1, 6)])
    )
    with settings(spark, {STEP_FILES: 1}):
        yield store


def test_resumed_purge_writes_only_missing_or_changed_partitions(
    spark, tmp_path, five_days
):
    with stopped_at(
        Location, "move_to", when=lambda _, path: path.endswith("2025-03-04")
    ):
        purge_alerts({"main": five_days}, NOW)
    (staging_dir,) = tmp_path.glob("*.unfinished-*")
    staged_files = set(read_part_files(staging_dir))
    assert len(staged_files) == 3 and five_days.read().count() == 6

    five_days.append(alerts(spark, [make_alert("late", "2025-03-02")]))
    purge_alerts({"main": FileAlertStore(spark, f"{tmp_path}/alerts")}, NOW)
    reused_files = staged_files & set(read_part_files(Path(five_days.table.path)))
    assert sorted(path.parent.name for path in reused_files) == [
        "day=2025-03-01",
        "day=2025-03-03",
    ]
    assert rows(read_table_directly(five_days.table), "hostname") == [("a",)] * 5 + [
        ("late",)
    ]


def test_purge_preserves_concurrently_appended_rows(spark, five_days):
    original_take = PendingVersion.take
    pending_alerts = [make_alert("late", "2025-03-01"), make_alert("late", NOW)]

    def take_with_concurrent_append(version, staging_dir, n_files) -> None:
        if staging_dir.children("day=2025-03-03*") and pending_alerts:
            five_days.append(alerts(spark, pending_alerts))
            pending_alerts.clear()
        original_take(version, staging_dir, n_files)

    with mock.patch.object(PendingVersion, "take", take_with_concurrent_append):
        purge_alerts({"main": five_days}, NOW)
    assert (
        rows(read_table_directly(five_days.table), "hostname")
        == [("a",)] * 5 + [("late",)] * 2
    )


def test_write_to_superseded_version_raises(spark, five_days):
    original_move = Location.move_files_to

    def purge_then_move(source, target):
        five_days.delete_before(at("2025-01-01"))
        return original_move(source, target)

    with mock.patch.object(Location, "move_files_to", purge_then_move), pytest.raises(
        VersionSupersededError
    ):
        five_days.append(alerts(spark, [make_alert("b", NOW)]))


def test_correction_overwrites_previously_ingested_document(spark, tmp_path):
    quarantine = quarantine_table(spark, f"{tmp_path}/q")
    for n, host in enumerate(["wrong", "right"]):
        store = DocumentStore(spark, f"{tmp_path}/d")
        ingest_feed(feed(spark, [make_payload("a", host)], n), store, quarantine)
    assert rows(read_documents(spark, f"{tmp_path}/d"), "hostname") == [("right",)]


def test_corrections_are_deferred_to_one_merge_while_inserts_apply_immediately(
    spark, tmp_path
):
    store = DocumentStore(spark, f"{tmp_path}/d")
    pending_corrections = correction_table(spark, f"{tmp_path}/c")
    quarantine = quarantine_table(spark, f"{tmp_path}/q")
    for n in (0, 0, 2, 4):
        feed_df = feed(
            spark,
            [make_payload("a", f"version {n}"), make_payload(f"new {n}", "h")],
            first_id=n,
        )
        ingest_feed(feed_df, store, quarantine, pending_corrections)
    assert rows(store.read(), "hostname") == [("h",)] * 3 + [("version 0",)]
    assert rows(pending_corrections.read(), "line_id") == [(2,), (4,)]
    for _ in range(2):
        merge_corrections(pending_corrections, store)
    assert rows(read_table_directly(store.table), "hostname") == [("h",)] * 3 + [
        ("version 4",)
    ]
    assert rows(pending_corrections.read()) == [] and store.table.path.endswith(
        "edition-1"
    )


def test_small_load_reads_only_row_groups_containing_its_ids(spark, tmp_path):
    store = DocumentStore(spark, f"{tmp_path}/d")
    quarantine = quarantine_table(spark, f"{tmp_path}/q")
    ids_df = spark.range(200_000).selectExpr(
        "md5(string(id)) AS doc_id",
        "date_add(DATE '2025-02-01', int(id % 20)) AS index_day",
    )
    store.table.append(
        ids_df.unionByName(documents(spark, []), allowMissingColumns=True)
    )
    feed_df = feed(
        spark, [make_payload(f"{n % 16:x}'\\${{new}}{n}", "h") for n in range(500)]
    )
    with counting_work(spark) as metrics:
        ingest_feed(feed_df, store, quarantine)
    assert metrics["rows"] < 10_000

    with counting_work(spark) as metrics:
        lookup_ids_df = (
            store.read(date(2025, 3, 12))
            .select("doc_id")
            .union(ids_df.select("doc_id").limit(1))
        )
        assert store.find(lookup_ids_df).count() == 501
    assert metrics["rows"] < 30_000
