"""Tests for report edge cases: ties, boundaries, duplicates and missing timestamps."""

from __future__ import annotations

from datetime import date
from math import inf, nan

import pyarrow as pa
import pytest

from fleetlens.operators.samples import select_features
from fleetlens.reports import health
from fleetlens.reports import alerts as alert_reports
from tests.builders import (
    make_alert,
    alerts,
    at,
    make_document,
    documents,
    naive_timestamp,
    report,
    make_score_document,
    make_scores_df,
)
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize(
    "other", [[1.0, 2.0], [1.0, 2.0, 2.0], [1.0, 1.0, 2.000001], [1.0, 1.0, None]]
)
def test_assert_same_rows_detects_missing_duplicates_and_changed_values(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 1.0, 2.0]}), pa.table({"x": other}))


def test_episode_spans_midnight_but_ends_at_normal_or_missing_minute(spark):
    scores = {
        "2025-03-11 23:59": -0.3,
        "00:00": -0.3,
        "00:01": 0,
        "00:02": -0.1,
        "00:04": -0.2,
    }
    score_docs = [
        make_score_document("a", ts, cpu=score) for ts, score in scores.items()
    ]
    episodes_df = health.anomaly_episodes(
        make_scores_df(spark, [*score_docs * 2, make_score_document("a", "00:00")])
    )
    assert rows(episodes_df, "end_ts", "n_minutes", "worst_ts") == [
        (naive_timestamp("00:00"), 2, naive_timestamp("2025-03-11 23:59")),
        (naive_timestamp("00:02"), 1, naive_timestamp("00:02")),
        (naive_timestamp("00:04"), 1, naive_timestamp("00:04")),
    ]


def test_host_status_uses_latest_minute_and_breaks_ties_by_feature_set_order(spark):
    score_docs = [
        make_score_document("a", "00:00", cpu=-0.9),
        make_score_document("a", "00:05", ALL=-0.1),
        make_score_document("a", "00:05", load=-0.1),
    ]
    status_df = health.latest_host_status(
        make_scores_df(spark, score_docs), at("00:03:30")
    )
    assert rows(status_df) == [
        ("a", naive_timestamp("00:05"), "load", -0.1, "anomaly", -2)
    ]


def test_threshold_sweep_returns_zeros_for_empty_input(spark):
    assert [
        row[2:] for row in rows(health.threshold_sweep(make_scores_df(spark, [])))
    ] == [(0,) * 4] * 30


def test_duplicate_alerts_get_consecutive_positions(spark, layout):
    alert_rows = [make_alert("b", "00:01")] * 8 + [
        make_alert("a", time) for time in ("00:01", "00:02", "00:03", None)
    ]
    history_df = alert_reports.alert_history(
        alerts(spark, alert_rows), at("00:01"), at("00:02")
    )
    assert rows(history_df, "position", "hostname") == list(
        enumerate("aa" + "b" * 8, start=1)
    )


def test_alerts_match_scores_only_within_lookback_window(spark):
    scores_df = make_scores_df(spark, [make_score_document("a", "00:01", cpu=-0.2)])
    matched = [make_alert("a", time) for time in ("00:01", "00:06:59")]
    unmatched = [make_alert("a", time) for time in ("00:00:59", "00:07", None, None)]
    alerts_df = alerts(spark, [*matched, *unmatched, make_alert("a", "00:01", "ALL")])
    assert rows(
        alert_reports.alerts_without_scores(alerts_df, scores_df),
        "datetime",
        "n_copies",
    ) == [
        (None, 2),
        (naive_timestamp("00:00:59"), 1),
        (naive_timestamp("00:01"), 1),
        (naive_timestamp("00:07"), 1),
    ]


def test_context_uses_latest_document_as_of_alert_even_if_incomplete(spark, layout):
    docs = [
        make_document("a", "load", "2020-01-01", 1, "ancient"),
        make_document("a", "load", "00:02", 2, "tied-1"),
        make_document("a", "load", "00:02", [inf, 3, nan], "tied-2"),
        make_document("a", "load", "00:02:00.000001", 4, "after"),
    ]
    alert_rows = [
        make_alert("a", "00:01", "load"),
        make_alert("a", "00:02", "load"),
        make_alert("a", "00:03", "cpu"),
    ]
    context_df = alert_reports.alert_metric_context(
        alerts(spark, alert_rows * 2), documents(spark, docs), since=at("00:00")
    )
    assert rows(context_df, "datetime", "doc_id", "features") == [
        (naive_timestamp("00:01"), "ancient", [1, 1, 1]),
        (naive_timestamp("00:02"), "tied-2", [None, 3, None]),
        (naive_timestamp("00:03"), None, None),
    ]
