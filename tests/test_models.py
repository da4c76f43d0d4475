"""Tests for fitting scalers and forests, and for scoring with saved models."""

from __future__ import annotations

from datetime import timedelta
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetlens.operators.clipping import clipped_scalers
from fleetlens.operators.samples import build_complete_series, select_features
from fleetlens.operators.scaler import apply_scaler, fit_scaler
from fleetlens.operators.scoring import (
    combine_scores,
    detect_alerts,
    label_samples,
    score_all_sets,
)
from fleetlens.operators.series import Series
from fleetlens.policy import ForestParams
from fleetlens.reports.baselines import scalers_by_run
from fleetlens.reports.trees import forest_feature_usage
from tests.builders import (
    RAW_SCORE,
    at,
    make_document,
    documents,
    make_df,
    make_model,
    models,
    naive_timestamp,
    report,
    make_host_models,
)
from tests.support import rows

SMALL_FOREST_PARAMS = ForestParams(n_trees=5, max_samples=16)
RAW_SCORE_SCHEMA = (
    "hostname string, feature_set string, sample_id string, ts timestamp, "
    "raw_score double, score_offset double"
)


def make_noisy_documents(host: str, n_docs: int, seed: int = 0) -> list[dict]:
    values = np.random.default_rng(seed).normal(size=(n_docs, 3))
    start = at("2025-03-01")
    return [
        make_document(
            host, "load", start + timedelta(minutes=n), list(row), f"{host}{n}"
        )
        for n, row in enumerate(values)
    ]


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    docs = [
        make_document("a", "load", "00:00", [value, 0.1, None]) for value in (1, 2, 3)
    ]
    samples_df = build_complete_series(documents(spark, docs)).samples
    scalers_df = fit_scaler(samples_df)
    assert rows(scalers_df, "means", "scales", "n_train") == [
        ([2, 0.1], [pytest.approx(0.816497), 1], 3)
    ]
    scaled = [z for (z,) in rows(apply_scaler(samples_df, scalers_df), "scaled")]
    assert scaled == [[pytest.approx(z, abs=1e-6), 0] for z in (-1.224745, 0, 1.224745)]


def test_scoring_uses_latest_model_with_exact_hostname_match(spark, layout):
    model_rows = [
        make_model("webapp1", "load", "2025-03-05", score_offset=-0.9),
        make_model(
            "webapp1",
            "load",
            feature_names=["system.load.5"],
            means=[10.0],
            scales=[2.0],
        ),
        make_model("idle", "load"),
        make_model("odd", "load", feature_names=["system.load.60"]),
    ]
    docs = [
        make_document("webapp1", "load", "00:00", [nan, None, 10 + 2 * z], str(z))
        for z in RAW_SCORE
    ]
    docs += [
        make_document("webapp1", "load", "00:00", [1, 1, nan]),
        *(make_document(host, "load", "00:00") for host in ("app1", "odd")),
    ]
    scores = dict(
        rows(
            score_all_sets(documents(spark, docs), models(spark, model_rows)),
            "sample_id",
            "score",
        )
    )
    assert scores == pytest.approx(
        {str(z): raw + 0.5 for z, raw in RAW_SCORE.items()}, abs=1e-6
    )


def test_all_feature_set_uses_latest_scorable_samples_and_requires_its_own_features(
    spark,
):
    model_rows = [
        model for model in make_host_models("a") if model["feature_set"] != "load"
    ]
    model_rows.append(make_model("a", "load", feature_names=["system.load.1"]))
    docs = [
        *report("a", "00:00:10", 0),
        make_document("a", "cpu", "00:00:20", 9),
        make_document("a", "cpu", "00:00:30", [5, *[None] * 8]),
        *report("a", "00:01:10", 0),
        make_document("a", "load", "00:01:20", [0, None, 0]),
    ]
    minute_scores_df = combine_scores(
        score_all_sets(documents(spark, docs), models(spark, model_rows))
    )
    assert rows(minute_scores_df, "ts", "cpu_label", "load_label", "all_label") == [
        (naive_timestamp("00:00"), -1, 1, -1)
    ]


def test_labels_and_alerts_use_different_thresholds(spark):
    raw_scores = [
        {"raw_score": score, "score_offset": 0.0} for score in (0.0, -0.05, -0.1, -0.11)
    ]
    scores_df = label_samples(make_df(spark, raw_scores, RAW_SCORE_SCHEMA))
    assert dict(rows(scores_df, "score", "label")) == {
        0: 1,
        -0.05: -1,
        -0.1: -1,
        -0.11: -1,
    }
    assert rows(detect_alerts(scores_df, col("ts")), "score", "status") == [(-0.11, -1)]


def test_feature_usage_is_reported_in_unscaled_units(spark):
    model = make_model(
        "a",
        "load",
        feature_names=["system.load.1", "system.load.5"],
        means=[10.0, 0],
        scales=[2.0, 1],
    )
    assert rows(
        forest_feature_usage(models(spark, [model])).drop("hostname", "feature_set")
    ) == [
        ("system.load.1", 2, 1, 0.5, 13.0, 20.0),
        ("system.load.5", 0, 0, None, None, None),
    ]


def test_clipping_stops_at_max_iterations_and_keeps_values_at_exactly_three_sigma(
    spark, layout
):
    values_with_outliers = [0.0] * 30 + [100.0**n for n in range(1, 5)]
    feature_rows = zip(
        values_with_outliers, [1.0] + [0.0] * 9 + [None] * 24, [7.0] * 33 + [9.0]
    )
    series = Series.of(
        select_features(
            documents(
                spark,
                [make_document("a", "load", "00:00", row) for row in feature_rows],
            )
        )
    )
    clipped_df = clipped_scalers(series, max_cuts=3)
    assert rows(clipped_df, "feature", "n", "n_kept", "n_rounds", "scale") == [
        ("system.load.1", 34, 31, 3, pytest.approx(np.std(values_with_outliers[:31]))),
        ("system.load.15", 10, 10, 0, pytest.approx(0.3)),
        ("system.load.5", 34, 33, 1, 1.0),
    ]
