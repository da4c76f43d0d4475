"""Tests for merging batches whose document IDs exceed the broadcast size limit."""

from __future__ import annotations

from math import inf, nan
from unittest import mock

from fleetlens.functions.features import reading_totals
from fleetlens.sources.documents import DocumentStore
from tests.builders import make_document, documents
from tests.support import rows, small_limits


def test_large_merge_does_not_shuffle_existing_documents(spark, tmp_path, capsys):
    store = DocumentStore(spark, f"{tmp_path}/documents")
    store.table.append(
        documents(
            spark, [make_document("old", "load", "00:00", 1, doc_id) for doc_id in "ab"]
        )
    )
    doc_ids = ["b", *(f"{n:040d}" for n in range(1000))]
    incoming_df = documents(
        spark, [make_document("new", "load", "00:00", 2, doc_id) for doc_id in doc_ids]
    )
    with (
        small_limits(spark, task_rows=1000, broadcast_bytes=20_000),
        mock.patch.object(store.table, "draft", wraps=store.table.draft) as draft_spy,
    ):
        assert rows(store.merge(incoming_df)) == [("b",)]
    copied_df, preserve_layout, _ = draft_spy.call_args.args
    copied_df.explain()
    assert (
        preserve_layout and "Exchange hashpartitioning" not in capsys.readouterr().out
    )
    assert rows(store.read().groupBy("hostname").count()) == [("new", 1001), ("old", 1)]


def test_totals_exclude_non_finite_values(spark):
    load_values = [
        [1, 2, 4],
        [None, 2, None],
        [nan, 2, 4],
        [inf, -inf, 4],
        [1e308] * 3,
        [None] * 3,
    ]
    documents_df = documents(
        spark,
        [
            make_document("a", "load", "00:00", v, str(n))
            for n, v in enumerate(load_values)
        ],
    )
    totals_df = documents_df.select("doc_id", reading_totals().alias("finite")).select(
        "doc_id", "finite.*"
    )
    assert [row[1:] for row in rows(totals_df)] == [
        (3, 7),
        (1, 2),
        (2, 6),
        (1, 4),
        (3, inf),
        (0, 0),
    ]
