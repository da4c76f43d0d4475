"""Test both quality models on held-out texts, and the heuristic counts against a reference."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm.hashing import ngram_hashes, word_hashes
from fleetlens.llm.quality_attention import (
    AttentionQualityModel,
    ForwardPass,
    NetworkParams,
    passage_features,
)
from fleetlens.llm.quality_rules import NgramQualityModel, platt_scaling
from fleetlens.llm.rows import vectorize_row_function
from fleetlens.llm.training import TrainingSample, sigmoid
from tests.llm.corpus import (
    documents,
    random_low_quality_text,
    make_labels_df,
    random_prose,
    with_extra_columns,
)
from tests.support import rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_and_only_rules_apply_without_labels(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "é😀",
        "#",
        "<|",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        " ",
        "\0",
    ]
    unique_words = [f"w{n}" for n in range(200_000)]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=n)) for n in range(0, 600, 5)),
        *(" ".join(unique_words[:n]) for n in (49, 50, 200_000)),
        *(" ".join(unique_words[:30] + ["x"] * n) for n in (30, 31)),
    ]
    docs_df = with_extra_columns(
        documents(spark, enumerate(texts)), "N_WORDS", "kept", "draw"
    )
    model = NgramQualityModel.fit(docs_df, make_labels_df(spark, []))
    predictions = model.judge(docs_df).toArrow()
    assert rows(predictions, "doc_id", *COUNT_COLUMNS) == [
        (n, *reference_quality_counts(t or "")) for n, t in enumerate(texts)
    ]
    outcomes = set(rows(predictions, "base_failed", "kept", "probability"))
    assert outcomes == {(True, False, 0.5), (False, True, 0.5)}
    assert rows(model.judge(docs_df.limit(0))) == []


def test_ngram_model_is_accurate_and_calibrated_with_noisy_labels(spark):
    rng = random.Random(1)
    texts = [
        random_prose(rng, 8) if n % 2 else random_low_quality_text(rng, 80)
        for n in range(1800)
    ]
    labels = [(n, n % 2 if rng.random() < 0.95 else 1 - n % 2) for n in range(1500)]
    docs_df = documents(spark, enumerate(texts))
    model = NgramQualityModel.fit(docs_df, make_labels_df(spark, labels))
    predictions = rows(
        model.judge(docs_df.filter("doc_id >= 1500")), "doc_id", "kept", "probability"
    )
    assert np.mean([kept == n % 2 for n, kept, _ in predictions]) > 0.98
    assert np.mean([p for n, _, p in predictions if n % 2]) == pytest.approx(
        0.95, abs=0.04
    )


def test_platt_scaling_recovers_parameters_and_stays_finite_on_separable_margins():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 3, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * margins - 1)
    assert platt_scaling(margins, labels.astype(float)) == pytest.approx(
        (0.5, -1), abs=0.06
    )
    slope, intercept = platt_scaling(
        np.repeat([-40.0, 40.0], 8), np.repeat([0.0, 1.0], 8)
    )
    assert sigmoid(40 * slope + intercept) == pytest.approx(0.9, abs=0.001)


def test_training_sample_respects_limits_and_ignores_invalid_labels(spark):
    records = [(n, "x" * (n + 1)) for n in range(60)] + [
        (60, None),
        (61, "y" * 5000),
        (None, "z"),
    ]
    labels = [(n, n % 2) for n in range(2, 62)] + [
        (0, None),
        (1, 7),
        (2, 1),
        (None, 1),
        (99, 1),
    ]
    docs_df = documents(spark, records * 2)
    labels_df = make_labels_df(spark, labels * 2)

    def get_sampled_lengths(**limits) -> list[int]:
        length_fn = vectorize_row_function(lambda text: (len(text),))
        return (
            TrainingSample(**limits)
            .features(docs_df, labels_df, length_fn, "n long")["n"]
            .to_pylist()
        )

    assert sorted(get_sampled_lengths(max_bytes=4000)) == [0, *range(4, 61)]
    assert len(get_sampled_lengths(max_docs=10)) == 10
    assert 150 < sum(get_sampled_lengths(max_bytes=200)) <= 200


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = NetworkParams(
        *(rng.normal(0, 0.3, param.shape) for param in NetworkParams.initial(rng))
    )
    bags = [
        passage_features(random_prose(random.Random(n), 7 * n).encode())
        for n in range(4)
    ]
    labels = np.array([0.0, 1.0, 0.0, 1.0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(np.abs(1 - labels - ForwardPass(perturbed, bags).scores)).mean()

    for name, gradient in ForwardPass(network, bags).gradient(labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    rng = random.Random(2)

    def make_passage(is_low_quality: bool) -> str:
        return " ".join(
            (
                random_low_quality_text(rng, 64)
                if is_low_quality
                else random_prose(rng, 9)
            ).split()[:64]
        )

    bad_indices = [None if n % 2 else rng.randrange(10) for n in range(400)]
    texts = [
        " ".join(make_passage(index == bad_index) for index in range(10))
        for bad_index in bad_indices
    ]
    docs_df = documents(spark, enumerate(texts))
    model = AttentionQualityModel.fit(
        docs_df, make_labels_df(spark, [(n, n % 2) for n in range(300)])
    )
    held_out = rows(
        model.score(docs_df.filter("doc_id >= 300")), "doc_id", "score", "attention"
    )
    assert [score >= 0.7 for _, score, _ in held_out] == [
        n % 2 == 1 for n in range(300, 400)
    ]
    assert all(
        np.argmax(weights) == bad_indices[n] for n, _, weights in held_out if n % 2 == 0
    )

    edge_cases = [
        (0, None),
        (1, ""),
        (2, " \n"),
        *[(3, "word")] * 2,
        (None, random_prose(rng, 20_000)),
    ]
    edge_cases_df = with_extra_columns(
        documents(spark, edge_cases), "score", "Attention"
    )
    scores = [score for _, score in rows(model.score(edge_cases_df), "doc_id", "score")]
    assert scores[0] > 0.7 and len(set(scores[1:4])) == len(set(scores[4:])) == 1
    assert all(0 <= score <= 1 for score in scores)
    assert rows(model.score(edge_cases_df.limit(0))) == []
    untrained_model = AttentionQualityModel.fit(
        edge_cases_df.limit(0), make_labels_df(spark, [])
    )
    assert set(rows(untrained_model.score(edge_cases_df), "score")) == {(0.5,)}


def test_ngram_probability_matches_reference(spark):
    def reference_probability(text: str) -> float:
        tokens_by_orders = {
            (1, 2): word_hashes(text.encode().split()),
            (2, 3): list(map(ord, text)),
        }
        counts = Counter(
            int(ngram_hashes(np.array(tokens[start : start + n], np.uint64), n)[0])
            >> 46
            for orders, tokens in tokens_by_orders.items()
            for n in orders
            for start in range(len(tokens) - n + 1)
        )
        margin = sum(
            weights[bucket] * math.sqrt(n / counts.total())
            for bucket, n in counts.items()
        )
        return 1 / (1 + math.exp(-margin - 0.3))

    rng = random.Random(6)
    weights = np.random.default_rng(6).normal(size=2**18)
    texts = ["", "a", random_prose(rng, 9, "ел"), random_low_quality_text(rng, 70)]
    predictions_df = NgramQualityModel(weights, 0.3).judge(
        documents(spark, enumerate(texts))
    )
    expected = [
        (n, pytest.approx(reference_probability(text), rel=1e-5))
        for n, text in enumerate(texts)
    ]
    assert rows(predictions_df, "doc_id", "probability") == expected


def test_attention_score_matches_reference(spark):
    def reference_score(text: str) -> float:
        total_weight, pooled = 0.0, 0.0
        for passage in passage_features(text.encode()).astype(float):
            encoded = np.tanh(passage @ network.encoder + network.encoder_bias)
            gated = np.tanh(encoded @ network.content) / (
                1 + np.exp(-encoded @ network.gate)
            )
            weight = math.exp(gated @ network.attention)
            total_weight = total_weight + weight
            pooled = pooled + weight * encoded
        return 1 / (
            1
            + math.exp(
                -pooled / total_weight @ network.classifier - network.classifier_bias[0]
            )
        )

    rng = random.Random(7)
    param_rng = np.random.default_rng(7)
    network = NetworkParams(
        *(
            param_rng.normal(0, 0.3, param.shape)
            for param in NetworkParams.initial(param_rng)
        )
    )
    texts = [
        "",
        random_prose(rng, 2),
        f"{random_prose(rng, 30)} {random_low_quality_text(rng, 200)}",
    ]
    scored_df = AttentionQualityModel(network).score(documents(spark, enumerate(texts)))
    expected = [
        (n, pytest.approx(reference_score(text))) for n, text in enumerate(texts)
    ]
    assert rows(scored_df, "doc_id", "score") == expected
