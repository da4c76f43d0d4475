"""End-to-end tests of what the batch jobs write to the stores, including on reruns."""

from __future__ import annotations

import json
from datetime import date, timedelta
from unittest import mock

import pytest

from fleetlens.cli import main
from fleetlens.operators.samples import select_features
from fleetlens.operators.scoring import attach_models, score_small_batch, score_samples
from fleetlens.policy import ForestParams
from fleetlens.scale.side_table import SideTable
from fleetlens.sources.alerts import read_alerts
from fleetlens.sources.scores import ScoreExport
from fleetlens.sources.stores import Stores
from tests import builders as build
from tests.builders import (
    at,
    make_document,
    documents,
    make_model,
    models,
    report,
    make_host_models,
)
from tests.support import counting_work, rows, small_limits

NOW = at("00:03:30")
SMALL_FOREST_PARAMS = ForestParams(n_trees=10)


@pytest.fixture
def stores(spark, tmp_path) -> Stores:
    return Stores.under(spark, str(tmp_path))


def make_history(host: str, n_hours: int = 40) -> list[dict]:
    """Build hourly metric documents with non-anomalous values, ending at midnight."""
    return [
        doc
        for n in range(n_hours)
        for doc in report(host, at("00:00") - timedelta(hours=n), n % 5)
    ]


@pytest.fixture
def newest(spark, stores):
    """Seed the stores and return two complete minutes for host a (one anomalous) plus three edge-case hosts."""
    model_rows = [
        *make_host_models("a"),
        make_model("cpu-only", "cpu"),
        make_model("lost-feature", "load"),
    ]
    stores.models.write_models(models(spark, model_rows))
    stores.scores.append(
        build.make_scores_df(
            spark, [build.make_score_document("a", "2025-03-11 23:58")]
        )
    )
    docs = [
        *report("a", "2025-03-11 23:57:59", 9),
        *report("a", "2025-03-11 23:58"),
        *report("a", "00:01", 9),
        make_document("a", "cpu", "00:02", 9),
        *report("cpu-only", "00:01"),
        make_document("lost-feature", "uptime", "00:01"),
        make_document("lost-feature", "load", "00:01", [9, None, 9]),
        *report("test-machine", "00:01", 9, env="TEST"),
    ]
    return documents(spark, docs)


def test_scoring_reads_trees_of_latest_run_only_without_shuffling_them(
    spark, stores, capsys
):
    runs = [make_host_models("a", trained=f"2025-02-{day}") for day in range(10, 20)]
    stores.models.write_models(models(spark, sum(runs, [])))
    recent_samples = SideTable.measure(
        select_features(documents(spark, report("a", "00:01")))
    )
    series, forests_df = attach_models(recent_samples.rows, stores.models.versions())
    with counting_work(spark) as metrics:
        assert len(forests_df.select("trees").collect()) == 6
    assert metrics["rows"] == 6 + 6

    score_small_batch(series, forests_df, recent_samples).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert "trees" in plan_above_scan and "Exchange" not in plan_above_scan


def test_scoring_shuffles_forests_of_skewed_hosts_only(spark):
    skewed_docs = [make_document("hot", "cpu", f"00:01:{10 + n}", n) for n in range(9)]
    recent_samples = SideTable.measure(
        select_features(documents(spark, report("a", "00:01") + skewed_docs))
    )
    models_df = models(spark, make_host_models("a") + make_host_models("hot"))
    with (
        small_limits(spark, task_rows=3, broadcast_bytes=2**20),
        mock.patch(
            "fleetlens.operators.scoring.score_samples", wraps=score_samples
        ) as score_samples_spy,
    ):
        actual = rows(
            score_small_batch(
                *attach_models(recent_samples.rows, models_df), recent_samples
            )
        )
    _, shuffled_forests_df, _ = score_samples_spy.call_args.args
    assert set(rows(shuffled_forests_df, "hostname")) == {("hot",)}
    assert len(actual) == 5 + 9 and actual == rows(
        score_samples(*attach_models(recent_samples.rows, models_df))
    )


def test_cli_runs_pipeline_end_to_end(spark, stores, tmp_path, capsys):
    documents(spark, make_history("a") + report("a", "00:01", 500)).write.parquet(
        f"{tmp_path}/inbox"
    )
    build.feed(spark, [None]).write.parquet(f"{tmp_path}/feed")

    def run_cli(*args: str, source: str = "inbox") -> None:
        common_args = [
            "--root",
            str(tmp_path),
            "--documents",
            f"{tmp_path}/{source}",
            "--trees",
            "10",
        ]
        main([args[0], *common_args, "--now", "2025-03-12T03:03:30+03:00", *args[1:]])

    run_cli("ingest", f"{tmp_path}/feed", source="indices")
    run_cli("train")
    run_cli("train", "--report", f"{tmp_path}/trained")
    run_cli("resume", "2025-03-12")
    run_cli("recalibrate")
    assert stores.models.versions().count() == 6
    run_cli("score", "--report", f"{tmp_path}/scored")
    assert stores.scores.read().count() == 2
    for name in ("trained", "scored"):
        assert (
            rows(spark.read.parquet(f"{tmp_path}/{name}"), "outcome") == [("ok",)] * 6
        )
    run_cli("catch-up")
    run_cli("monitor", f"{tmp_path}/inbox", "--drain")
    assert stores.scores.read().count() == 41

    run_cli("tidy", "--now", "2025-07-09")
    assert stores.scores.read().count() == 41
    run_cli("dashboard", "a", "--out", f"{tmp_path}/dashboard")
    assert spark.read.parquet(f"{tmp_path}/dashboard").count() == 6 * 41

    run_cli("export", f"{tmp_path}/export")
    assert ScoreExport(spark, f"{tmp_path}/export").read().count() == 41
    csv_spec = json.dumps(
        {"path": f"{tmp_path}/csv", "format": "csv", "options": {"sep": ";"}}
    )
    for _ in range(2):
        run_cli("score", "--scores", csv_spec)
    assert rows(spark.read.csv(f"{tmp_path}/csv", sep=";"), "_c0") == [("a",)] * 2
    run_cli("transfer", f"{tmp_path}/metrics-out", f"{tmp_path}/scores-out")
    run_cli("analyze", "a", "--out", f"{tmp_path}/chart")
    assert spark.read.parquet(f"{tmp_path}/chart/counts").count() == 6


def test_cli_merges_corrections_and_locates_stores(spark, stores, tmp_path, capsys):
    def run_cli(command: str, *args: str) -> list[str]:
        main([command, "--root", str(tmp_path), "--now", "2025-03-12T00:03:30Z", *args])
        return capsys.readouterr().out.splitlines()

    documents_df = documents(
        spark,
        [*report("a", "00:01", 9)[1:], make_document("a", "cpu", "00:01", 9, "wrong")],
    )
    documents_df.write.parquet(f"{tmp_path}/documents", partitionBy="index_day")
    stores.models.write_models(models(spark, make_host_models("a")))
    run_cli("score")
    run_cli("similar", "--out", f"{tmp_path}/similar")
    assert rows(spark.read.parquet(f"{tmp_path}/similar"), "position", "distance") == [
        (1, None)
    ]

    correction_payload = json.dumps({"_id": "wrong", "@timestamp": "2025-03-11T12:00Z"})
    build.feed(spark, [correction_payload]).write.parquet(f"{tmp_path}/feed")
    run_cli("ingest", f"{tmp_path}/feed")
    assert run_cli("expired") == [] and stores.scores.read().count() == 1
    run_cli("merge", "--rescore")
    run_cli("merge", f"{tmp_path}/feed")
    assert {f"{tmp_path}/documents", f"{tmp_path}/scores"} < set(run_cli("expired"))
    assert f"documents {tmp_path}/documents.edition-1" in run_cli(
        "locate", "--views", "default"
    )
    corrected_df = spark.table("default.documents").filter("doc_id = 'wrong'")
    assert (
        rows(corrected_df, "index_day") == [(date(2025, 3, 11),)]
        and rows(stores.scores.read()) == []
    )
