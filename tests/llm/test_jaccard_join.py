"""Test the Jaccard similarity join against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest

from fleetlens.llm import jaccard_join
from fleetlens.llm.jaccard_join import (
    SimilarityRule,
    jaccard_components,
    jaccard_pairs,
    remove_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    reference_component_ids,
    with_extra_columns,
    random_words,
)
from tests.support import rows, small_limits


def shingles(text: str, n: int) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1))


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + 1] = random_words(rng, rng.randint(0, 2))
    return edited


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate near-threshold clusters, a similarity chain, shared passages and exact duplicates."""
    rng = random.Random(5)
    bases = [random_words(rng, rng.choice([12, 60, 150])) for _ in range(12)]
    variants = [
        apply_random_edits(rng, base, rng.randint(0, 4))
        for base in bases
        for _ in range(14)
    ]
    chain_words = random_words(rng, 500)
    passages = [random_words(rng, 40) for _ in range(6)]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 9)]
    composite_docs = [
        sum(rng.sample(passages, rng.randint(1, 4)), random_words(rng, 3))
        for _ in range(60)
    ]
    quoting_docs = [random_words(rng, 80) + passages[0] for _ in range(30)]
    corpus = [
        " ".join(words) for words in variants + chain + composite_docs + quoting_docs
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_rows", [4, 1024])
def test_components_match_brute_force(spark, texts, block_rows):
    shingle_sets = [shingles(text, 5) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)]
    component_ids = reference_component_ids(range(len(shingle_sets)), edges)
    actual = jaccard_components(
        documents(spark, enumerate(texts)), block_rows=block_rows
    )
    assert rows(actual) == [
        (n, len(shingle_set), component_ids[n])
        for n, shingle_set in enumerate(shingle_sets)
    ]


def test_sharding_skewed_shingles_sets_and_clusters_preserves_results(spark, texts):
    docs = documents(spark, enumerate(texts + texts[:2] * 20))
    expected = rows(jaccard_components(docs))
    with small_limits(spark, task_rows=5, broadcast_bytes=2**20):
        assert rows(jaccard_components(docs)) == expected


def test_pairs_and_overlaps_are_exact_with_custom_threshold_and_small_panels(
    spark, texts
):
    shingle_sets = [shingles(text, 2) for text in texts]
    representative_ids = {}
    expected_members = [
        (n, representative_ids.setdefault(shingle_set, n))
        for n, shingle_set in enumerate(shingle_sets)
    ]
    expected_pairs = [
        (i, j, len(a & b), len(a | b))
        for (a, i), (b, j) in combinations(representative_ids.items(), 2)
        if 2 * len(a & b) >= len(a | b)
    ]
    with mock.patch.object(jaccard_join, "_PANEL_COLUMNS", 3):
        actual = jaccard_pairs(
            documents(spark, enumerate(texts)), SimilarityRule(Fraction(1, 2), 2), 5
        )
        assert [rows(df) for df in actual] == [expected_pairs, expected_members]


def test_large_near_duplicate_cluster_skips_tile_comparison(spark):
    base = " ".join(random_words(random.Random(0), 60))
    docs = spark.range(20_000).selectExpr("id AS doc_id", f"'{base} ' || id AS text")
    with mock.patch.object(
        jaccard_join, "_tile_edges", lambda *_: pytest.fail("a tile was built")
    ):
        assert rows(jaccard_components(docs).groupBy("component_id").count()) == [
            (0, 20_000)
        ]


def get_components_and_pair_count(spark, texts: list[str]) -> tuple[list[int], int]:
    """Return each text's component ID and the number of row pairs compared across all tiles."""
    n_pairs = spark.sparkContext.accumulator(0)
    original_tile_edges = jaccard_join._tile_edges

    def tile_edges_spy(tile, rule):
        n_pairs.add(
            len(tile.filter(tile["is_low"])) * len(tile.filter(tile["is_high"]))
        )
        return original_tile_edges(tile, rule)

    with mock.patch.object(jaccard_join, "_tile_edges", tile_edges_spy):
        result = rows(
            jaccard_components(documents(spark, enumerate(texts)), block_rows=100)
        )
    return [component_id for *_, component_id in result], n_pairs.value


def test_pair_count_is_linear_when_first_document_only_quotes_near_duplicates(spark):
    base, comment = (" ".join(random_words(random.Random(seed), 60)) for seed in (0, 1))
    texts = [f"{base} {comment}", *(f"{base} {n}" for n in range(2000))]
    component_ids, n_pairs = get_components_and_pair_count(spark, texts)
    assert component_ids == [0] + [1] * 2000 and 0 < n_pairs < 20 * len(texts)


def test_pair_count_is_linear_for_templated_documents_just_below_threshold(spark):
    template = " ".join(random_words(random.Random(0), 60))
    texts = [
        " ".join([template, *(f"{n}-{field}" for field in range(8))])
        for n in range(2000)
    ]
    component_ids, n_pairs = get_components_and_pair_count(spark, texts)
    assert component_ids == list(range(2000)) and n_pairs < 20 * len(texts)


def test_handles_edge_case_rows_and_extra_columns(spark):
    long_text = " ".join(map(str, range(100_000)))
    data = [
        *enumerate([None, None, "", " \n", "Two\x0bWORDS", "two words", "É", "é"]),
        *[(8, "a b c d e f g h i")] * 2,
        (9, "a b c d e f g h"),
        (9, "A lesser text"),
        (None, "two words"),
        (10, long_text),
        (11, f"{long_text} more"),
    ]
    docs = with_extra_columns(
        documents(spark, data), "digest", "n_own", "component_id", "shingles"
    )
    shingle_counts = [0, 0, 0, 0, 1, 1, 1, 1, 5, 4, 99_996, 99_997]
    component_ids = [0, 1, 2, 3, 4, 4, 6, 7, 8, 8, 10, 10]
    assert rows(jaccard_components(docs)) == [
        (None, 1, None),
        *zip(range(12), shingle_counts, component_ids),
    ]
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == [
        (n,) for n in (None, *sorted(set(component_ids)))
    ]
    assert rows(jaccard_components(docs.limit(0))) == []
