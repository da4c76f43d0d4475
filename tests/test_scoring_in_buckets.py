"""Tests for scoring against the bucketed model store without shuffling the forests."""

from __future__ import annotations

import re

import pytest

from fleetlens.operators.samples import select_features
from fleetlens.operators.scoring import score_all_sets
from fleetlens.sources.models import ModelStore
from tests.builders import (
    make_document,
    documents,
    make_model,
    models,
    report,
    make_host_models,
)
from tests.support import rows, small_limits


@pytest.mark.parametrize(("broadcast_bytes", "is_sorted"), [(20_000, False), (0, True)])
def test_forests_are_never_shuffled_and_sorted_only_for_large_inputs(
    spark, tmp_path, capsys, broadcast_bytes, is_sorted
):
    store = ModelStore(spark, f"{tmp_path}/models")
    models_df = models(spark, make_host_models("a"))
    store.write_models(models_df)
    documents_df = documents(
        spark, [row for n in range(60) for row in report("a", f"00:{n:02d}", n % 9)]
    )
    with small_limits(spark, task_rows=1000, broadcast_bytes=broadcast_bytes):
        scores_df = score_all_sets(
            documents_df, store.versions(), n_buckets=store.table.n_buckets()
        )
    scores_df.explain("formatted")
    plan_sections = capsys.readouterr().out.split("\n\n")
    forest_operators = {
        section.split()[1] for section in plan_sections if "trees#" in section
    }
    assert (
        "Exchange" not in forest_operators and ("Sort" in forest_operators) == is_sorted
    )
    assert ("ShuffledHashJoin Inner BuildRight" in plan_sections[0]) != is_sorted
    assert rows(scores_df) == rows(score_all_sets(documents_df, models_df)) != []


def test_samples_are_aggregated_after_shuffle_and_hot_host_filter_is_pushed_down(
    spark, tmp_path, capsys
):
    unknown_feature_model = make_model("c", "load", feature_names=["system.load.60"])
    models_df = models(
        spark,
        [
            *make_host_models("a"),
            *make_host_models("b", score_offset=-0.3),
            unknown_feature_model,
        ],
    )
    store = ModelStore(spark, f"{tmp_path}/models")
    store.write_models(models_df)
    report_rows = [
        row for n, host in enumerate("aaaaabbc") for row in report(host, f"00:0{n}", n)
    ]
    documents_df = documents(
        spark, [*report_rows, make_document("b", "load", "00:09", [1, None, 1])]
    )
    with small_limits(spark, task_rows=3, broadcast_bytes=4000):
        scores_df = score_all_sets(
            documents_df, store.versions(), n_buckets=store.table.n_buckets()
        )
    scores_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"ObjectHashAggregate.*\n.*ObjectHashAggregate.*\n.*Exchange", plan
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(hostname,a\).*\nReadSchema: .*trees", plan
    )
    assert rows(scores_df) == rows(score_all_sets(documents_df, models_df)) != []
