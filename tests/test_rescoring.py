"""Tests for propagating document changes to the score history."""

from __future__ import annotations

from datetime import date
from unittest import mock

from pyspark.sql.functions import lit

from fleetlens.operators.scoring import (
    combine_scores,
    score_all_sets,
    to_score_documents,
)
from fleetlens.plans import rescoring
from fleetlens.sources.editions import PendingVersion
from fleetlens.sources.scores import ScoreStore
from tests.builders import (
    make_document,
    documents,
    models,
    naive_timestamp,
    report,
    make_score_document,
    make_scores_df,
    make_host_models,
)
from tests.support import (
    assert_same_rows,
    counting_work,
    read_table_directly,
    rows,
    stopped_at,
)

EARLIER = date(2025, 3, 1)
TODAY = date(2025, 3, 14)


def test_rescores_only_changed_minutes_and_matches_full_recompute(
    spark, tmp_path, layout
):
    def make_minute_docs(ts: str, cpu_id: str | None) -> list[dict]:
        return report("a", ts)[1:] + (
            [make_document("a", "cpu", ts, 1, cpu_id)] if cpu_id else []
        )

    cpu_ids = ["moved", None, "corrected", "resent", "untouched", "spoiled"]
    stored_docs = [
        doc
        for n, cpu_id in enumerate(cpu_ids)
        for doc in make_minute_docs(f"00:0{n}", cpu_id)
    ]
    changed_docs = [
        make_document("a", "cpu", "00:01", 1, "moved"),
        make_document("a", "cpu", "00:02", 9, "corrected"),
        make_document("a", "cpu", "00:03", 1, "resent"),
        make_document(None, "cpu", "00:05", 1, "spoiled"),
    ]
    existing_df = documents(spark, stored_docs)
    updates_df = documents(spark, changed_docs)
    models_df = models(spark, make_host_models("a"))
    store = ScoreStore(spark, f"{tmp_path}/scores")
    store.append(
        to_score_documents(
            combine_scores(score_all_sets(existing_df, models_df)), lit(EARLIER)
        )
    )

    def run_rescoring():
        reopened_store = ScoreStore(spark, f"{tmp_path}/scores")
        return rescoring.rescore_changed_minutes(
            updates_df, existing_df, models_df, reopened_store, TODAY
        )

    with stopped_at(PendingVersion, "publish"):
        run_rescoring()
    with mock.patch.object(
        rescoring, "score_all_sets", wraps=score_all_sets
    ) as score_spy:
        assert rows(run_rescoring(), "ts", "change") == [
            (naive_timestamp("00:00"), "withdrawn"),
            (naive_timestamp("00:01"), "added"),
            (naive_timestamp("00:02"), "revised"),
            (naive_timestamp("00:05"), "withdrawn"),
        ]
    assert (naive_timestamp("00:04"),) not in rows(score_spy.call_args.args[0], "ts")
    assert rows(run_rescoring()) == [] and store.table.path.endswith("edition-1")

    merged_df = existing_df.join(updates_df, "doc_id", "left_anti").unionByName(
        updates_df
    )
    expected_df = combine_scores(score_all_sets(merged_df, models_df))
    assert_same_rows(
        read_table_directly(store.table).select(expected_df.columns), expected_df
    )
    assert rows(store.read(), "run_day") == [(EARLIER,)] * 3 + [(TODAY,)]


def test_scans_history_once_to_compare_and_once_to_copy(spark, tmp_path):
    store = ScoreStore(spark, f"{tmp_path}/scores")
    n_hosts = 5000
    store.append(
        make_scores_df(
            spark, [make_score_document(f"h{n}", "00:00") for n in range(n_hosts)]
        )
    )
    documents_df = documents(spark, report("h0", "00:00"))
    models_df = models(spark, make_host_models("h0"))
    late_df = documents(spark, [make_document("h0", "cpu", "00:00:30", 9)])
    with counting_work(spark) as metrics:
        changes_df = rescoring.rescore_changed_minutes(
            late_df, documents_df, models_df, store, TODAY
        )
    assert metrics["rows"] < 2.1 * n_hosts
    assert rows(changes_df, "hostname", "change") == [("h0", "revised")]
    assert store.read().count() == n_hosts


def test_appending_scores_cleans_up_upstream_shuffle_blocks(spark, tmp_path):
    def list_shuffle_blocks() -> set[str]:
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        return {
            name
            for name in disk_manager.getAllBlocks().mkString(" ").split()
            if "shuffle" in name
        }

    documents_df = documents(spark, report("a", "00:00"))
    models_df = models(spark, make_host_models("a"))
    scores_df = to_score_documents(
        combine_scores(score_all_sets(documents_df, models_df)), lit(TODAY)
    )
    store = ScoreStore(spark, f"{tmp_path}/scores")
    blocks_before = list_shuffle_blocks()
    appended_df = store.append(scores_df)
    assert list_shuffle_blocks() <= blocks_before
    assert_same_rows(appended_df, scores_df)


def test_interrupted_update_resumes_only_for_identical_scores(spark, tmp_path):
    store = ScoreStore(spark, f"{tmp_path}/scores")
    store.append(make_scores_df(spark, [make_score_document("a", "00:00")]))
    documents_df = documents(spark, report("a", "00:00"))
    models_df = models(spark, make_host_models("a"))

    def rescore_late_document(value: float):
        late_df = documents(
            spark, [make_document("a", "cpu", "00:00:30", value, "late")]
        )
        return rescoring.rescore_changed_minutes(
            late_df, documents_df, models_df, store, TODAY
        )

    for value in (9, 0):
        with stopped_at(PendingVersion, "publish"):
            rescore_late_document(value)
    with mock.patch.object(PendingVersion, "take") as mock_take:
        rescore_late_document(0)
    assert not mock_take.called and rows(store.read(), "cpu_label") == [(1,)]


def test_deduplicates_scores_when_resent_or_malformed_documents_change_nothing(
    spark, tmp_path
):
    stored_docs = report("a", "00:00") * 2 + [
        {**make_document("a", "load", "00:00"), "doc_id": None}
    ]
    documents_df = documents(spark, stored_docs)
    models_df = models(spark, make_host_models("a"))
    scores_df = to_score_documents(
        combine_scores(score_all_sets(documents_df, models_df)), lit(EARLIER)
    )
    store = ScoreStore(spark, f"{tmp_path}/scores")
    store.append(scores_df.union(scores_df))
    updates_df = documents(
        spark,
        [
            stored_docs[0],
            make_document(None, "cpu", "00:00", 9),
            make_document("a", None, "00:00"),
        ],
    )
    assert (
        rows(
            rescoring.rescore_changed_minutes(
                updates_df, documents_df, models_df, store, TODAY
            )
        )
        == []
    )
    assert_same_rows(store.read(), scores_df)


def test_empty_input_is_a_noop(spark, tmp_path):
    store = ScoreStore(spark, f"{tmp_path}/scores")
    empty_df = documents(spark, [])
    documents_df = documents(spark, report("a", "00:00"))
    models_df = models(spark, make_host_models("a"))
    assert (
        rows(
            rescoring.rescore_changed_minutes(
                empty_df, documents_df, models_df, store, TODAY
            )
        )
        == []
    )
    assert rows(store.read()) == []
