"""Test source divergence against a dense reference that uses arbitrary-precision integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fleetlens.llm.quadtree import EMPTY, QuadTree, find_leaf_pairs
from fleetlens.llm.source_divergence import AuditRule, source_divergence
from tests.llm.corpus import documents, with_extra_columns, random_words
from tests.support import rows


def brute_force_divergence(records: list[tuple], min_docs: int) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    results = []
    for _, text, lang, source in records:
        lowercased = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))

    def smooth_distribution(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def compute_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, source_counts in term_counts.items():
        vocab = [term for term, n in doc_frequencies[lang].items() if n >= min_docs]
        q = smooth_distribution(sum(source_counts.values(), Counter()), vocab)
        distributions = {
            source: smooth_distribution(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in distributions.items():
            pairs = {
                o: sum(compute_divergence(p[t], distributions[o][t]) for t in vocab)
                for o in distributions
                if o != source
            }
            terms = {
                t: compute_divergence(p[t], q[t])
                for t in vocab
                if source_counts[source][t] and p[t] > q[t]
            }
            for part, values, limit in [("pair", pairs, None), ("term", terms, 10)]:
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0]))[
                    :limit
                ]
                results += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(results)


def test_divergence_is_exact_across_tiles_with_skewed_source(spark, layout):
    rng, records = random.Random(0), []
    for n in range(500):
        source = "hot" if n % 3 == 0 else f"s{int(rng.expovariate(0.1))}"
        text = " ".join(
            random_words(
                rng, rng.randint(0, 30), "st" if source.endswith("1") else "ka"
            )
        )
        records.append((n, text, "xy"[n % 7 == 0], source))
    result_df = source_divergence(
        documents(spark, records).repartition(3), AuditRule(2, tile_depth=1)
    )
    assert rows(result_df) == brute_force_divergence(records, 2)


def test_dual_tree_traversal_prunes_pairs_of_empty_quadrants():
    tree = QuadTree.build(
        np.array([3, 500]), np.array([9, 400]), np.array([7, 8]), depth=6
    )
    pairs = find_leaf_pairs(tree, QuadTree.of_zeros(6), (512, 20))
    assert sorted(zip(pairs.first_row, pairs.second_row)) == [
        (first_row, second_row) for first_row in (0, 62) for second_row in range(3)
    ]
    assert set(pairs.second) == {EMPTY}
    assert (tree.squares()[0, 3, 1], tree.squares()[1, 4, 0], tree.squares().sum()) == (
        7,
        8,
        15,
    )


def test_term_share_is_exact_without_overflow_for_large_counts(spark):
    large_counts_df = spark.sql(
        f"SELECT {10**13 + 1} AS count, {3 * 10**14} AS size, {10**8}L AS n_terms"
    )
    expected = 1 + 10**9 * (10**13 + 3) // (3 * 10**14 + 2 * 10**8)
    assert rows(large_counts_df.select(AuditRule().share("count", "size"))) == [
        (expected,)
    ]


def test_handles_edge_case_rows_and_extra_columns(spark):
    records = [
        *[(1, "Tie1tie Äb äb 😀 ｚ", "x", "a")] * 10,
        *[(None, "other " * 50_000, "x", None)] * 9,
        (2, "other", "x", ""),
        (3, None, "x", "silent"),
        (4, "", "x", "twin"),
        (5, "rare", None, "a"),
        (6, "12", "", "b"),
        (7, "alone", "y", "a"),
    ]
    docs_df = with_extra_columns(
        documents(spark, records), "term", "count", "value", "column"
    )
    assert rows(source_divergence(docs_df)) == brute_force_divergence(records, 10)
    assert rows(source_divergence(docs_df.limit(0))) == []
