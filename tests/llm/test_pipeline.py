"""Test the corpus pipeline on hand-crafted cases and the queries on sample datasets."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from fleetlens.llm import queries, queries_sql
from fleetlens.scale.scratch import stage
from tests.llm.corpus import documents, random_prose, with_extra_columns
from tests.support import assert_same_rows, rows, run_sql


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(0)
    clean_texts = [random_prose(rng, 12, "ka" if n % 3 else "st") for n in range(120)]
    unique_text = random_prose(rng, 30)
    long_text = random_prose(rng, 5000)
    edge_cases = {
        200: None,
        201: "",
        202: "1234 5678",
        203: "ωψξ φχθ " * 30,
        210: clean_texts[1],
        211: f"{clean_texts[2]} Kama.",
        220: f"{unique_text} {clean_texts[4]}",
        221: f"{clean_texts[5]} {clean_texts[7]}",
        230: long_text,
        None: random_prose(rng, 12),
    }
    data = [
        (n, text, "ka" if n % 3 else "st", "ab"[n % 2])
        for n, text in enumerate(clean_texts)
    ]
    data += [(n, text, None, None) for n, text in edge_cases.items()] + data[:1]
    docs = documents(spark, [(*row, len(row[1] or "")) for row in data])
    docs = with_extra_columns(docs, "score", "removed", "size")
    results = []
    for _, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, "unused"))
        results.append(docs.toArrow())
    language_filtered, doc_deduped, substring_deduped, mixed, tokenized = results

    assert all(
        table.column_names == list(corpus_pipeline.COLUMNS) for table in results[:-1]
    )
    assert rows(language_filtered, "doc_id") == [
        (n,) for n in (None, 0, *range(120), 210, 211, 220, 221, 230)
    ]
    assert rows(doc_deduped, "doc_id") == [
        (n,) for n in (None, *range(120), 220, 221, 230)
    ]
    expected_texts = {
        None: edge_cases[None],
        **dict(enumerate(clean_texts)),
        220: unique_text,
        230: long_text,
    }
    assert rows(substring_deduped, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected_texts.items()
    ]
    copy_counts = Counter(mixed["doc_id"].to_pylist())
    assert {copy_counts[n] for n in range(0, 120, 2)} == {1, 2} and copy_counts[1] >= 2
    assert rows(tokenized, "doc_id", "decoded_sha256") == [
        (n, hashlib.sha256(expected_texts[n].encode()).hexdigest())
        for (n,) in rows(mixed, "doc_id")
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3]),
        ("jaccard_join", [None, 0, 1, 2, 3]),
        ("substring_dedup", [None, 0, 1, 2, 3]),
        ("mix_sources", [None, 0, 1, 2, 3, 3]),
        ("byte_bpe", [None, 0, 1, 2, 3, 3]),
    ],
)
def test_single_stage_handles_edge_case_rows_without_language_labels(spark, name, kept):
    text = random_prose(random.Random(1), 8)
    data = [(0, None), (1, ""), (2, " 12 "), (3, text), (3, text), (None, text)]
    docs = with_extra_columns(
        documents(spark, data), "score", "removed", "size", "n_tokens", "kept"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").toArrow()
    assert rows(result, "doc_id") == [(doc_id,) for doc_id in kept]
    if name == "byte_bpe":
        assert rows(result, "doc_id", "n_tokens")[1:3] == [(0, 0), (1, 0)]
    else:
        assert rows(result) == [(n, dict(data)[n], None, None, None) for n in kept]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy_on_full_table(spark, data_root, query, truth, is_right):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, truth), "doc_id"
    )
    n_total, n_correct = (
        predictions_df.filter("held_out")
        .selectExpr("count(*)", f"count_if({is_right})")
        .first()
    )
    assert n_total > 50 and n_correct >= 0.97 * n_total


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.source_mix, "documents"),
        (queries.quality_verdicts, "documents"),
        (queries.token_digests, "documents"),
        (queries.page_texts, "pages"),
        (queries.texts_without_repeats, "documents"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, data_root, query, table):
    input_df = queries.read_table(spark, f"{data_root}/sf0.001", table)
    key = input_df.columns[0]
    assert rows(query(spark, f"{data_root}/sf0.001"), key) == rows(input_df, key)


@pytest.mark.parametrize("name", [name for name in vars(queries_sql) if name.isupper()])
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    tables = ("documents", "embeddings", "pages", "benchmark")
    expected = run_sql(getattr(queries_sql, name), data_dir, tables)
    assert_same_rows(getattr(queries, name.lower())(spark, data_dir), expected)
