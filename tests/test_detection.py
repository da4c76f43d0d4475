"""Tests for evaluating saved models on injected anomalies."""

from __future__ import annotations

from fleetlens.reports.detection import evaluate_detection
from fleetlens.scale.scratch import stage
from tests.builders import make_document, documents, make_model, models
from tests.support import counting_work, rows, small_limits


def test_samples_are_shuffled_and_scored_once_with_skewed_series(spark, capsys):
    docs_df = documents(
        spark, [make_document(host, "load", "00:00", 0) for host in "aaaaab"]
    )
    models_df = models(spark, [make_model(host, "load") for host in "ab"])
    cogrouped_df = evaluate_detection(docs_df, models_df, shifts=(1, 6))
    cogrouped_df.explain()
    assert (
        "Generate"
        not in capsys.readouterr().out.partition("FlatMapCoGroupsInArrow")[2]
        != ""
    )
    with small_limits(spark, task_rows=3, broadcast_bytes=2**20):
        split_df = evaluate_detection(docs_df, models_df, shifts=(1, 6))
    split_df.explain()
    assert "FlatMapCoGroupsInArrow" not in capsys.readouterr().out
    for result_df in (cogrouped_df, split_df):
        assert rows(result_df, "hostname", "shift", "n", "n_alerts_planted", "auc") == [
            ("a", 1, 5, 0, 0.5),
            ("a", 6, 5, 5, 1.0),
            ("b", 1, 1, 0, 0.5),
            ("b", 6, 1, 1, 1.0),
        ]


def test_baseline_samples_are_ranked_once_for_all_shifts(spark, capsys):
    docs_df = documents(spark, [make_document("a", "load", "00:00", 0)])
    evaluate_detection(docs_df, models(spark, [make_model("a", "load")])).explain()
    _, window_input_plan = capsys.readouterr().out.split("Window [")
    assert "Generate" not in window_input_plan


def test_active_model_versions_are_resolved_in_one_scan(spark):
    docs_df = documents(
        spark,
        [make_document(host, "load", "00:00") for host in ("h0", "unknown", None)],
    )
    models_df = stage(
        models(spark, [make_model(f"h{n}", "load") for n in range(50)] * 2)
    )
    with counting_work(spark) as metrics:
        result_df = evaluate_detection(docs_df, models_df, shifts=[1])
    assert metrics["rows"] == 100
    assert rows(result_df, "hostname", "n") == [("h0", 1)]


def test_auc_counts_ties_as_half_and_excludes_invalid_documents(spark, layout):
    valid_docs = [
        *[make_document("a", "load", "00:00", 0, "twice")] * 2,
        make_document("a", "load", "00:00", 5),
    ]
    valid_docs.append({**make_document("a", "load", "00:00", 9), "doc_id": None})
    invalid_docs = [
        make_document(None, "load", "00:00"),
        make_document("a", None, "00:00"),
        make_document("a", "load", "00:00", None),
    ]
    docs_df = documents(spark, valid_docs + invalid_docs)
    models_df = models(spark, [make_model("a", "load")])
    assert rows(evaluate_detection(docs_df, models_df, shifts=(6, 0, -4, 1, 6))) == [
        ("a", "load", -4, 4, 1, 0, 1, 0, 6.5 / 16),
        ("a", "load", 1, 4, 1, 2, 1, 2, 11 / 16),
        ("a", "load", 6, 4, 1, 4, 1, 4, 14 / 16),
    ]


def test_empty_documents_or_shifts_return_no_rows(spark):
    docs_df = documents(spark, [make_document("a", "load", "00:00")])
    models_df = models(spark, [make_model("a", "load")])
    assert rows(evaluate_detection(docs_df, models_df, shifts=())) == []
    assert rows(evaluate_detection(documents(spark, []), models_df)) == []
