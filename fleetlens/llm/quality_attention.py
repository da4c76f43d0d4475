"""Score the quality of documents by attention-based multiple-instance learning.

Only documents have labels. A small network encodes every passage, gated attention learns which
passages decide, and the weighted mean of the encodings is classified (Ilse, Tomczak and Welling,
ICML 2018). So one bad stretch can sink a long document, wherever it lies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fleetlens.llm.hashing import (
    bucket_indices,
    repeated_ngram_mask,
    ngram_hashes,
    word_hashes,
)
from fleetlens.llm.rows import vectorize_row_function, utf8_bytes, with_computed_columns
from fleetlens.llm.training import TrainingSample, sigmoid

_PASSAGE_WORDS = 64
_BUCKET_BITS = 8
_N_FEATURES = 2**_BUCKET_BITS + 4
_N_HIDDEN, _N_GATES = 32, 16


def passage_features(text: bytes) -> np.ndarray:
    """One row per passage of up to 64 words: its hashed byte pairs, and the shape of its words.

    The passages of a text are equally long and cover it. A text without words has one, of zeros.
    """
    words = text.split()
    if not words:
        return np.zeros((1, _N_FEATURES), np.float32)
    hashes = word_hashes(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_passages = -(-len(words) // _PASSAGE_WORDS)
    passage = np.arange(len(words)) * n_passages // len(words)
    n_words = np.bincount(passage)

    spaced = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    cells = np.repeat(passage << _BUCKET_BITS, lengths + 1)
    cells += bucket_indices(ngram_hashes(spaced, 2), _BUCKET_BITS)
    counts = np.bincount(cells, minlength=n_passages << _BUCKET_BITS).reshape(
        n_passages, -1
    )

    stutters = np.append(False, hashes[1:] == hashes[:-1])
    per_word = (stutters, repeated_ngram_mask(hashes, 3), 1 / lengths)
    shape = [np.bincount(passage, values) / n_words for values in per_word]
    shares = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
    return np.column_stack([shares, *shape, n_words / _PASSAGE_WORDS]).astype(
        np.float32
    )


class NetworkParams(NamedTuple):
    """The parameters of encoder, gated attention and classifier, or a gradient of them."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def initial(cls, random: np.random.Generator) -> NetworkParams:
        """Random layers under a classifier that gives 0.5 for everything."""

        def layer(*shape: int) -> np.ndarray:
            return random.normal(0, shape[0] ** -0.5, shape)

        return cls(
            encoder=4 * layer(_N_FEATURES, _N_HIDDEN),
            encoder_bias=np.zeros(_N_HIDDEN),
            content=layer(_N_HIDDEN, _N_GATES),
            gate=layer(_N_HIDDEN, _N_GATES),
            attention=layer(_N_GATES),
            classifier=np.zeros(_N_HIDDEN),
            classifier_bias=np.zeros(1),
        )


class ForwardPass:
    """A network applied to some documents, each a matrix of passages."""

    def __init__(self, network: NetworkParams, bags: Sequence[np.ndarray]) -> None:
        sizes = np.array([len(bag) for bag in bags])
        self.network = network
        self.passages = np.concatenate(bags, dtype=np.float64)
        self.starts = np.cumsum(sizes) - sizes
        self.owner = np.repeat(np.arange(len(bags)), sizes)
        self.encoded = np.tanh(self.passages @ network.encoder + network.encoder_bias)
        self.content = np.tanh(self.encoded @ network.content)
        self.gate = sigmoid(self.encoded @ network.gate)
        interest = (self.content * self.gate) @ network.attention
        raised = np.exp(
            interest - np.maximum.reduceat(interest, self.starts)[self.owner]
        )
        self.weights = raised / np.add.reduceat(raised, self.starts)[self.owner]
        self.pooled = np.add.reduceat(self.weights[:, None] * self.encoded, self.starts)
        self.scores = sigmoid(
            self.pooled @ network.classifier + network.classifier_bias
        )

    def gradient(self, good: np.ndarray) -> NetworkParams:
        """The gradient of the mean cross-entropy against the documents' labels."""
        network = self.network
        by_logit = (self.scores - good) / len(good)
        by_pooled = np.outer(by_logit, network.classifier)[self.owner]
        by_interest = self.weights * np.vecdot(
            self.encoded - self.pooled[self.owner], by_pooled
        )
        by_gated = np.outer(by_interest, network.attention)
        by_content = by_gated * self.gate * (1 - self.content**2)
        by_gate = by_gated * self.content * self.gate * (1 - self.gate)
        by_encoded = self.weights[:, None] * by_pooled
        by_encoded += by_content @ network.content.T + by_gate @ network.gate.T
        by_encoded *= 1 - self.encoded**2
        return NetworkParams(
            encoder=self.passages.T @ by_encoded,
            encoder_bias=by_encoded.sum(axis=0),
            content=self.encoded.T @ by_content,
            gate=self.encoded.T @ by_gate,
            attention=(self.content * self.gate).T @ by_interest,
            classifier=self.pooled.T @ by_logit,
            classifier_bias=by_logit.sum(keepdims=True),
        )


@dataclass(frozen=True)
class AttentionQualityModel:
    """A fitted network."""

    network: NetworkParams

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample: TrainingSample = TrainingSample(),
    ) -> AttentionQualityModel:
        """Learn from a bounded sample of labelled documents. Without any, every score is 0.5."""
        flat = vectorize_row_function(lambda text: (passage_features(text).ravel(),))
        table = sample.features(docs, labels, flat, "passages array<float>")
        bags = [
            cells.values.to_numpy().reshape(-1, _N_FEATURES)
            for cells in table["passages"]
        ]
        return cls(
            _train_network(
                bags, table["quality"].to_numpy(), np.random.default_rng(sample.seed)
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the `score` of each whole `text`, from 0 to 1, and the `attention` to its passages.

        A null text counts as empty, and has one passage. Each row is scored alone, so that equal
        texts get equal scores. An input column with the name of an added one is replaced, and no
        rows give no rows.
        """

        def evaluate(text: bytes) -> tuple:
            evaluation = ForwardPass(self.network, [passage_features(text)])
            return evaluation.scores[0], evaluation.weights.astype(np.float32)

        schema = "score double, attention array<float>"
        return with_computed_columns(
            docs, [utf8_bytes("text")], vectorize_row_function(evaluate), schema
        )


def _train_network(
    bags: Sequence[np.ndarray],
    good: np.ndarray,
    random: np.random.Generator,
    n_steps: int = 1000,
    batch_docs: int = 32,
    rate: float = 0.01,
    decay: float = 0.05,
) -> NetworkParams:
    """Fit a network by Adam with decoupled weight decay and a fading rate."""
    network = NetworkParams.initial(random)
    moments = [(np.zeros_like(values), np.zeros_like(values)) for values in network]
    for step in range(1, n_steps + 1 if bags else 0):
        batch = random.integers(len(bags), size=batch_docs)
        gradient = ForwardPass(network, [bags[place] for place in batch]).gradient(
            good[batch]
        )
        for values, slope, (mean, square) in zip(network, gradient, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            values -= rate * (1 - step / n_steps) * (move + decay * values)
    return network
