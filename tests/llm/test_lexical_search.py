"""Test ranked lexical search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext

from fleetlens.llm.lexical_search import LexicalIndex, Postings, score_top_k_candidates
from tests.builders import make_df
from tests.llm.corpus import documents, random_prose, with_extra_columns, random_words
from tests.support import rows


def items(spark, data):
    records = [{"item_id": item_id, "text": text} for item_id, text in data]
    return make_df(spark, records, "item_id string, text string")


def count_terms(text: str | None) -> Counter:
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return Counter(term.encode().lower() for term in re.findall(pattern, text or ""))


def brute_force_search(docs: dict, queries: dict, k: int) -> list[tuple]:
    term_counts = {
        doc_id: terms for doc_id, text in docs.items() if (terms := count_terms(text))
    }
    n_docs = len(term_counts)
    n_terms = sum(terms.total() for terms in term_counts.values())
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    idf = {
        t: int(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freq.items()
    }

    def score_bm25(query_terms: Counter, tf: Counter) -> int:
        length_norm = 50 + 50 * tf.total() * n_docs // n_terms
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 20 * length_norm))
            for t in query_terms & tf
        )

    results = []
    for item_id, text in sorted(queries.items()):
        ranked = sorted(
            (-score_bm25(count_terms(text), tf), doc_id)
            for doc_id, tf in term_counts.items()
        )
        results += [
            (item_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return results


def test_ranking_matches_brute_force_across_segments_blocks_and_ties(
    spark, tmp_path, layout
):
    rng = random.Random(0)
    texts = [f"The {random_prose(rng, rng.randint(1, 6))}" for _ in range(400)]
    texts += texts[:1] * 200
    docs = dict(zip(rng.sample(range(-300, 300), 600), texts))
    queries = {
        f"q{n}": " ".join(random_words(rng, rng.randint(1, 12))) for n in range(30)
    }
    queries |= {"copied": texts[0], "common": "THE the", "long": " ".join(texts)}

    data = list(docs.items())
    for name, subset in [("a", data[::2]), ("b", data[1::2])]:
        LexicalIndex.build(
            documents(spark, subset), f"{tmp_path}/{name}", segment_bytes=4_000
        )
    index = LexicalIndex.open(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    assert index.segments.count() > 20
    actual = index.search(items(spark, queries.items()), k=7, block_bytes=4_000)
    assert rows(actual) == brute_force_search(docs, queries, 7)


def test_broadcasts_one_query_block_at_a_time(spark):
    original_broadcast = SparkContext.broadcast
    broadcasts = []

    def all_broadcasts_destroyed() -> bool:
        return not any(block._jbroadcast.isValid() for block in broadcasts)

    def broadcast_spy(context, value):
        assert all_broadcasts_destroyed()
        broadcasts.append(original_broadcast(context, value))
        return broadcasts[-1]

    docs = dict(enumerate(["a b", "b c", "c d d"]))
    queries = {term: term for term in "abcd"}
    index = LexicalIndex.build(documents(spark, docs.items()))
    with mock.patch.object(SparkContext, "broadcast", broadcast_spy):
        actual = index.search(items(spark, queries.items()), k=2, block_bytes=1)
    assert len(broadcasts) == 4 and all_broadcasts_destroyed()
    assert rows(actual) == brute_force_search(docs, queries, 2)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), min_size=8, max_size=8), max_size=6),
    st.integers(1, 4),
)
def test_accumulator_pruning_preserves_top_k_with_ties(impacts, k):
    matrix = np.array(impacts, np.int64).reshape(-1, 8)
    postings = [
        Postings(row.nonzero()[0], row[row > 0], 1, row.max())
        for row in matrix
        if row.any()
    ]
    totals, (docs, scores) = matrix.sum(axis=0), score_top_k_candidates(
        postings, 8, k, 1
    )
    assert scores.tolist() == totals[docs].tolist()
    assert set(docs) >= set(np.flatnonzero(totals >= max(np.sort(totals)[-k], 1)))


def test_common_term_contributes_to_scores_without_adding_candidates():
    rare = Postings(np.array([3, 70]), np.array([5, 6]), 100, 6)
    common = Postings(np.arange(1000), np.full(1000, 9), 1, 9)
    docs, scores = score_top_k_candidates([rare, common], 1000, 2, 1)
    assert (docs.tolist(), scores.tolist()) == ([3, 70], [509, 609])


def test_handles_edge_case_rows_and_extra_columns(spark):
    docs = {
        0: None,
        1: "",
        2: "?!",
        3: "ÄB äb a_b\0x1",
        4: "a " * 300_000 + "last",
        5: "b",
    }
    queries = {
        "null": None,
        "empty": "",
        "new": "zz",
        "case": "Äb",
        "end": "LAST x1",
        "b": "b",
    }
    extra_rows = [(5, "b"), (5, "a"), (None, "b")]
    docs_df = with_extra_columns(
        documents(spark, [*docs.items(), *extra_rows]), "score", "terms", "query"
    )
    queries_df = items(spark, [*queries.items(), ("b", "a"), (None, "b")])
    queries_df = with_extra_columns(queries_df, "query", "doc_id")
    index = LexicalIndex.build(docs_df, segment_bytes=1)
    assert rows(index.search(queries_df)) == brute_force_search(docs, queries, 50)
    assert rows(index.search(queries_df.limit(0))) == []
    assert rows(LexicalIndex.build(docs_df.limit(0)).search(queries_df)) == []
