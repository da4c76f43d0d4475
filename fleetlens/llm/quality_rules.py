"""Filter documents using count-based heuristics and a calibrated linear n-gram model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlens.llm.hashing import (
    bucket_indices,
    code_points,
    repeated_ngram_mask,
    ngram_hashes,
    word_hashes,
)
from fleetlens.llm.rows import vectorize_row_function, utf8_bytes, with_computed_columns
from fleetlens.llm.training import TrainingSample, sigmoid

Features = tuple[np.ndarray, np.ndarray]

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_WORD_ORDERS, _CHAR_ORDERS = (1, 2), (2, 3)
_FEATURE_BITS = 18
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramQualityModel:
    """Logistic regression on hashed word and character n-grams, with calibrated coefficients."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample: TrainingSample = TrainingSample(),
    ) -> NgramQualityModel:
        """Train on 80% of a bounded sample and calibrate on the remaining 20%.

        Without labels every probability is 0.5, so only the count-based rules reject documents.
        """
        table = sample.features(
            docs,
            labels,
            vectorize_row_function(
                lambda text: _ngram_features(*_encode_words_and_chars(text))
            ),
            "indices array<int>, values array<float>",
        )
        targets = table["quality"].to_numpy()
        features = [
            (indices.values.to_numpy(), values.values.to_numpy())
            for indices, values in zip(table["indices"], table["values"])
        ]
        n_calibration = int(np.ceil(len(features) * _CALIBRATION_FRACTION))
        weights = _fit_logistic_regression(
            features[n_calibration:], targets[n_calibration:]
        )
        margins = np.array(
            [weights[indices] @ values for indices, values in features[:n_calibration]]
        )
        slope, intercept = platt_scaling(margins, targets[:n_calibration])
        return cls((weights * slope).astype(np.float32), intercept)

    def judge(
        self, docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
    ) -> DataFrame:
        """Add counts, the `probability` of good quality, and filter flags for each full `text`.

        Words are split on ASCII whitespace. The counts are `n_words`, `word_chars` (code points in
        words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line), and
        `n_repeat_words` (words in repeated trigrams). `base_failed` reflects only the count-based
        rules, while `kept` also checks the probability. Values equal to a threshold pass.
        Null text is treated as empty, and rows are evaluated independently.
        Added columns overwrite input columns of the same name. Empty input produces empty output.
        """
        docs_with_metrics = with_computed_columns(
            docs,
            [utf8_bytes("text")],
            vectorize_row_function(self._measure),
            "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, probability double",
        )
        n_words = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
        )
        fails_rules = (n_words < thresholds.min_words) | is_repetitive
        passes_filter = ~fails_rules & (
            col("probability") >= thresholds.min_probability
        )
        return docs_with_metrics.withColumns(
            {"base_failed": fails_rules, "kept": passes_filter}
        )

    def _measure(self, text: bytes) -> tuple:
        words, chars = _encode_words_and_chars(text)
        lines = [line for line in text.split(b"\n") if line.strip()]
        indices, values = _ngram_features(words, chars)
        return (
            len(words),
            len(chars) - _count_chars(text, _WHITE_SPACE),
            _count_chars(text, _SYMBOLS),
            len(lines) - len(set(lines)),
            np.count_nonzero(repeated_ngram_mask(words, 3)),
            sigmoid(float(self.weights.take(indices) @ values) + self.intercept),
        )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds (Platt, 1999).

    Labels are smoothed towards 0.5 with one pseudocount per class, so a perfectly separable sample
    does not produce probabilities of 0 or 1.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + 1e-3 * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def _count_chars(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _encode_words_and_chars(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(text.split()), code_points(text.decode(errors="replace")).astype(
        np.uint64
    )


def _ngram_features(words: np.ndarray, chars: np.ndarray) -> Features:
    """Return a sparse unit vector of the square root of each n-gram bucket's relative frequency."""
    hashes = np.concatenate(
        [ngram_hashes(words, n) for n in _WORD_ORDERS]
        + [ngram_hashes(chars, n) for n in _CHAR_ORDERS]
    )
    indices, counts = np.unique(
        bucket_indices(hashes, _FEATURE_BITS).astype("i4"), return_counts=True
    )
    return indices, np.sqrt(counts / len(hashes), dtype=np.float32)


def _fit_logistic_regression(
    features: Sequence[Features],
    labels: np.ndarray,
    n_epochs: int = 8,
    learning_rate: float = 2.0,
) -> np.ndarray:
    """Fit logistic regression weights using SGD with linear learning rate decay."""
    weights = np.zeros(2**_FEATURE_BITS)
    intercept = 0.0
    for epoch in range(n_epochs):
        for (indices, values), label in zip(features, labels):
            error = label - sigmoid(weights[indices] @ values + intercept)
            step = learning_rate * (1 - epoch / n_epochs) * error
            weights[indices] += step * values
            intercept += 0.1 * step
    return weights
