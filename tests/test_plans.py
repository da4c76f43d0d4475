"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from fleetlens.operators.scoring import current_versions
from fleetlens.queries import alerts, models, samples, scoring, steps
from fleetlens.queries.snapshot import Snapshot
from fleetlens.session import settings

# The JVM does not JIT-compile larger methods, so they run interpreted and about 10x slower.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query, mode: str = "simple") -> str:
        full_plan_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": 9999,
        }
        with settings(spark, full_plan_conf):
            query(spark, f"{data_root}/sf0.001").explain(mode)
        return capsys.readouterr().out

    return explain


def test_host_discovery_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(steps.active_hosts)
    assert (
        "EqualTo(index_day,2025-03-12)" in plan and "EqualTo(metricset,uptime)" in plan
    )
    assert (
        "struct<index_day:date,hostname:string,metricset:string,aim_of_use:string>"
        in plan
    )


def test_latest_model_lookup_prunes_trees_column(plan_of):
    assert "trees" not in plan_of(
        lambda *args: current_versions(Snapshot(*args).models)
    )


def test_cap_series_prunes_feature_columns(plan_of):
    plan = plan_of(samples.cap_series)
    assert "system" not in plan and "GreaterThanOrEqual(index_day,2025-02-10)" in plan


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (samples.flatten_documents, 0),
        (scoring.scale_samples, 0),
        (samples.align_metricsets, 1),
        (samples.apply_per_series, 1),
        (scoring.rescore_samples, 3),
    ],
)
def test_number_of_shuffles(plan_of, query, n_shuffles):
    plan = plan_of(query)
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize("query", [alerts.top_alerting_hosts, samples.subsample_series])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        samples.flatten_documents,
        samples.align_metricsets,
        samples.approx_feature_quantiles,
        models.fit_scalers,
        scoring.rescore_samples,
    ],
)
def test_codegen_methods_stay_under_jit_limit(plan_of, query):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize("query", [samples.align_metricsets])
def test_alignment_scans_samples_once_and_does_not_sort_before_shuffle(plan_of, query):
    plan = plan_of(query)
    assert len(re.findall("FileScan .*readings", plan)) == 1
    assert "Sort" not in plan.partition("Exchange hashpartitioning(minute")[2] != ""
