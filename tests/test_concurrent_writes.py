"""Test that appends neither lose nor duplicate rows while retention publishes a table version."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from fleetlens.plans.reconciliation import repair_alert_stores
from fleetlens.scale.files import Location
from fleetlens.sources.alerts import (
    KEY_COLUMNS,
    FileAlertStore,
    purge_alerts,
    write_alerts,
)
from fleetlens.sources.editions import TableVersions, PendingVersion
from fleetlens.sources.scores import ScoreStore
from fleetlens.streaming.runner import MicroBatch
from tests.builders import make_alert, alerts, at, make_score_document, make_scores_df
from tests.support import read_table_directly, rows, stopped_at

NOW = at("00:03:30")
EXPECTED_ROWS = [("kept",), ("new",)]

# The new version is published before the writer's files are moved in, or after it has copied them.
RACE_POINTS = pytest.mark.parametrize(
    "moment", [(Location, "move_files_to"), (TableVersions, "confirm")]
)


@contextmanager
def just_before(
    owner: type, method: str, other_job: Callable[[], object]
) -> Iterator[None]:
    """Run `other_job` to completion just before the block's first call to `method`."""
    original = getattr(owner, method)
    pending_jobs = [other_job]

    def wrapper(*args):
        if pending_jobs:
            pending_jobs.pop()()
        return original(*args)

    with mock.patch.object(owner, method, wrapper):
        yield
    assert not pending_jobs


@pytest.fixture
def store(spark, tmp_path) -> FileAlertStore:
    store = FileAlertStore(spark, f"{tmp_path}/alerts")
    store.append(
        alerts(spark, [make_alert("expired", "2024-01-01"), make_alert("kept", NOW)])
    )
    return store


@pytest.fixture
def new_alert(spark):
    sample_columns = {"sample_id": lit("s"), "sample_ts": col("datetime")}
    return alerts(spark, [make_alert("new", NOW)]).withColumns(sample_columns)


@pytest.mark.parametrize("step", ["take", "offer", "publish"])
def test_new_version_includes_rows_appended_at_any_purge_step(store, new_alert, step):
    with just_before(PendingVersion, step, lambda: store.append(new_alert)):
        purge_alerts({"main": store}, NOW)
    assert rows(read_table_directly(store.table), "hostname") == EXPECTED_ROWS
    assert store.table.path.endswith(".edition-1")


def test_pending_version_from_interrupted_purge_does_not_block_writers(
    tmp_path, store, new_alert
):
    with stopped_at(PendingVersion, "publish"):
        purge_alerts({"main": store}, NOW)
    store.append(new_alert)
    assert store.table.editions.abandoned() == []
    purge_alerts({"main": store}, NOW)
    assert rows(read_table_directly(store.table), "hostname") == EXPECTED_ROWS
    assert store.table.editions.abandoned() == [str(*tmp_path.glob("*.outdated-*"))]


@RACE_POINTS
def test_alerts_are_written_exactly_once_during_concurrent_purge(
    store, new_alert, moment
):
    with just_before(*moment, lambda: purge_alerts({"main": store}, NOW)):
        write_alerts(new_alert, {"main": store}, may_repeat=False)
    assert rows(read_table_directly(store.table), "hostname") == EXPECTED_ROWS


@RACE_POINTS
def test_micro_batch_appends_exactly_once_during_concurrent_purge(
    store, new_alert, moment
):
    with just_before(*moment, lambda: purge_alerts({"main": store}, NOW)):
        MicroBatch(7, may_repeat=False).append(store.table, new_alert, KEY_COLUMNS)
    assert rows(read_table_directly(store.table), "hostname") == EXPECTED_ROWS


@RACE_POINTS
def test_repair_completes_during_concurrent_purge(
    spark, tmp_path, store, new_alert, moment
):
    mirror = FileAlertStore(spark, f"{tmp_path}/mirror")
    mirror.append(store.read().unionByName(new_alert))
    with just_before(
        *moment, lambda: purge_alerts({"main": store, "mirror": mirror}, NOW)
    ):
        repair_alert_stores(store, mirror)
    for repaired_store in (store, mirror):
        assert (
            rows(read_table_directly(repaired_store.table), "hostname") == EXPECTED_ROWS
        )


@RACE_POINTS
@pytest.mark.parametrize("write", [ScoreStore.write_scores, ScoreStore.fill_gaps])
def test_scores_are_written_exactly_once_during_concurrent_purge(
    spark, tmp_path, moment, write
):
    score_store = ScoreStore(spark, f"{tmp_path}/scores")
    existing_scores = [
        make_score_document("expired", "2024-01-01", "2024-01-01"),
        make_score_document("kept", "00:00"),
    ]
    score_store.append(make_scores_df(spark, existing_scores))
    with just_before(*moment, lambda: score_store.purge(date(2025, 3, 12))):
        written_df = write(
            score_store, make_scores_df(spark, [make_score_document("new", "00:01")])
        )
    assert rows(written_df, "hostname") == [("new",)]
    assert rows(read_table_directly(score_store.table), "hostname") == EXPECTED_ROWS
