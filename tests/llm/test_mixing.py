"""Test source mixing: check targets against exact fractions and sample sizes against targets."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from fleetlens.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.builders import make_df
from tests.llm.corpus import documents, with_extra_columns
from tests.support import rows


def make_weights_df(spark, *pairs):
    records = [{"source": source, "weight": weight} for source, weight in pairs]
    return make_df(spark, records, "source string, weight double")


def exact_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    remaining_budget = Fraction(sum(sizes.values()))
    for source in sorted(
        sizes, key=lambda source: Fraction(sizes[source], weights[source])
    ):
        remaining_weight = sum(
            weights[other] for other in sizes if other not in targets
        )
        targets[source] = min(
            remaining_budget * weights[source] / remaining_weight, 3 * sizes[source]
        )
        remaining_budget -= targets[source]
    return targets


def test_redistributes_excess_until_no_source_exceeds_cap(spark, layout):
    rng = random.Random(1)
    n_docs = {"B": 3000, "a": 8, "b": 300, "é": 420, "😀": 40, None: 130}
    data = [
        (rng.randint(1, 60), source) for source, n in n_docs.items() for _ in range(n)
    ]
    docs = documents(
        spark, [(n, "w " * size, None, s) for n, (size, s) in enumerate(data)]
    )
    sizes = Counter()
    for size, source in data:
        sizes[source] += size
    targets = exact_targets(sizes, dict(zip(n_docs, [1, 2, 3] * 2)))

    plan = plan_mix(docs, cyclic_weights(docs, (1, 2, 3))).toArrow()
    sampled_words = Counter()
    copy_counts = {source: set() for source in n_docs}
    for row in plan.to_pylist():
        size, source = data[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (size, sizes[source])
        assert row["target"] == pytest.approx(float(targets[source]), rel=1e-12)
        assert row["taken"] == row["copies"] * size <= 3 * size
        sampled_words[source] += row["taken"]
        copy_counts[source].add(row["copies"])
    assert len(plan) == len(data)
    assert all(abs(sampled_words[source] - targets[source]) <= 31 for source in n_docs)
    assert copy_counts["a"] == copy_counts["b"] == {3} and copy_counts["B"] == {0, 1}


def test_sample_depends_on_seed_not_row_order(spark):
    docs = documents(
        spark, [(n, "w " * (n % 7 + 1), None, "ab"[n % 2]) for n in range(300)]
    )
    weights = make_weights_df(spark, ("a", 1), ("b", 3))
    baseline = rows(mix_sources(docs, weights))
    assert rows(mix_sources(docs.repartition(5), weights)) == baseline
    assert rows(mix_sources(docs, weights, seed=1)) != baseline
    planned_copies = rows(
        plan_mix(docs, weights).filter("copies > 0"), "doc_id", "copies"
    )
    assert Counter(row[0] for row in baseline) == dict(planned_copies)


def test_handles_edge_case_rows_and_extra_columns(spark):
    data = [
        (1, None, None, "empty"),
        (2, " \t\r\n", None, "empty"),
        (3, "one word two", None, "unlisted"),
        *[(4, "same row", None, None)] * 2,
        (None, "w " * 200_000, None, ""),
    ]
    docs = with_extra_columns(
        documents(spark, data), "SIZE", "draw", "weight", "copies"
    )
    weights = make_weights_df(
        spark, ("empty", 1), (None, 1), (None, 1), ("", 1), ("unlisted", None)
    )
    plan = plan_mix(docs, weights, max_epochs=2, total_words=10**9).toArrow()
    assert rows(plan, "doc_id", "size", "target", "copies", "draw") == [
        (None, 200_000, 400_000, 2, "extra"),
        (1, 0, 0, 0, "extra"),
        (2, 0, 0, 0, "extra"),
        (3, 2, 0, 0, "extra"),
        *[(4, 2, 8, 2, "extra")] * 2,
    ]
    empty_df = mix_sources(docs.limit(0), cyclic_weights(docs.limit(0), (1, 2)))
    assert empty_df.columns == docs.columns and empty_df.count() == 0
