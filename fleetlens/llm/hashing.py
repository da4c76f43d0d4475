"""64-bit word and n-gram hashes that are deterministic across machines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_ROLLING_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return one hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per n-gram, in order, or an empty array for fewer than `n` symbols."""
    ngram_count = max(len(symbols) - n + 1, 0)
    hashes = np.full(ngram_count, n, np.uint64)
    for offset in range(n):
        hashes *= _ROLLING_MULTIPLIER
        hashes += symbols[offset : offset + ngram_count]
    hashes ^= hashes >> np.uint64(31)
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


def bucket_indices(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the top `n_bits` of each hash as a bucket index."""
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


def repeated_ngram_mask(words: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the words in any repeated n-gram, including its first occurrence."""
    _, inverse, counts = np.unique(
        ngram_hashes(words, n), return_inverse=True, return_counts=True
    )
    mask = np.zeros(len(words), bool)
    mask[np.flatnonzero(counts[inverse] > 1)[:, None] + np.arange(n)] = True
    return mask
