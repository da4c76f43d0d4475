"""Extract and hash sentence spans and word spans from a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from fleetlens.llm.hashing import code_points, ngram_hashes, word_hashes

# A sentence ends at a line break or terminal punctuation and includes its trailing whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’»)\]]*(?=\s))\s*"""
)
_CHUNK_WORDS = 10

# Lengths are measured in quarter-word units.
_WORD_LENGTH = 4
# Scripts written without spaces, as (first code point, last code point, length per character).
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x109F, 1),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x17FF, 1),  # Khmer
    (0x3001, 0x30FF, 2),  # Ideographic punctuation, kana
    (0x3400, 0x9FFF, 2),  # Han
    (0xF900, 0xFAFF, 2),  # Han, compatibility forms
    (0xFF01, 0xFF9F, 2),  # Full-width and half-width forms
    (0x20000, 0x323AF, 2),  # Han, extensions
]


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for the sentence spans and word spans used in deduplication.

    A sentence span is a minimal run of at least `span_sentences` sentences and `min_words` words.
    The word minimum keeps stock phrases from counting as passages. A run that reaches `ample_words`
    words qualifies regardless of sentence count. Spans are compared by a 128-bit hash of their words.

    A passage may start or end mid-sentence, or have no sentence punctuation at all. To cover these
    cases, chunk boundaries are placed every few words, and the `ample_words` words after each one
    form a word span. With the defaults, a duplicate of more than 40 words is always detected, and
    at most ten words remain at either end.

    Scripts without spaces are compared character by character. Two Chinese or Japanese characters
    count as one word, as do four characters of Thai and neighboring scripts.
    """

    span_sentences: int = 3
    min_words: int = 20
    ample_words: int = 30

    def __post_init__(self) -> None:
        if self.span_sentences < 1 or not 1 <= self.min_words <= self.ample_words:
            raise ValueError("a span needs a sentence, and from 1 to ample_words words")


class Spans(NamedTuple):
    """Parallel arrays of each span's `text` index, offsets, 64-bit hash halves and span type.

    `is_echo` flags spans that duplicate an earlier span in the same text.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    high: np.ndarray
    low: np.ndarray
    of_sentences: np.ndarray
    is_echo: np.ndarray


class _TokenizedTexts:
    """Concatenated texts split into word tokens, one per character in scripts without spaces."""

    def __init__(self, texts: list[str]) -> None:
        self.joined = "\n".join([*texts, ""])
        codes = code_points(self.joined)
        char_lengths = _character_lengths().take(codes, mode="clip")
        is_word_start = char_lengths > 0
        is_word_start[1:] &= (char_lengths[1:] < _WORD_LENGTH) | (
            char_lengths[:-1] < _WORD_LENGTH
        )
        starts = np.flatnonzero(is_word_start)
        self.offsets = np.append(starts, len(codes))
        self.length_before = np.append(0, char_lengths[starts].cumsum(dtype=np.int64))

        self.text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.text = self.text_offsets.searchsorted(self.offsets, "right") - 1
        is_nonspace = char_lengths > 0
        spaced = np.insert(
            codes[is_nonspace], np.flatnonzero(is_word_start[is_nonspace]), ord(" ")
        )
        self.normalized = spaced.tobytes().decode("utf-32-le").encode() + b" "
        self._byte_offsets = np.flatnonzero(
            np.frombuffer(self.normalized, np.uint8) == ord(" ")
        )

    def in_one_text(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Check whether each half-open word range is in bounds and within a single text."""
        return self.text[starts] == self.text.take(ends - 1, mode="clip")

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
        """Return the 128-bit hash of each word range as two 64-bit halves."""
        ranges = zip(
            self._byte_offsets[starts].tolist(), self._byte_offsets[ends].tolist()
        )
        digests = [
            xxh3_128_digest(self.normalized[start:end], seed) for start, end in ranges
        ]
        return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def find_spans(texts: list[str], rule: SpanRule) -> Spans:
    """Extract all spans from `texts`. Each text's spans are independent of the rest of the batch."""
    words = _TokenizedTexts(texts)
    sentence_spans = _sentence_spans(words, rule)
    word_spans = _word_spans(words, rule)
    # The word after a word span is hashed but not removed, as the word after a passage often matches
    # by chance. A separate seed keeps it from matching a sentence span at the same position.
    high, low = np.vstack(
        [
            words.hashes(*sentence_spans, 0),
            words.hashes(word_spans[0], word_spans[1] + 1, 1),
        ]
    ).T
    start_words, end_words = np.hstack([sentence_spans, word_spans])
    text_ids = words.text[start_words]
    text_start = words.text_offsets[text_ids]
    text_end = words.text_offsets[text_ids + 1] - 1
    start = np.where(
        words.text[start_words - 1] == text_ids,
        words.offsets[start_words] - text_start,
        0,
    )
    end = np.minimum(words.offsets[end_words], text_end) - text_start

    order = low.argsort(kind="stable")
    is_repeat = np.zeros(len(text_ids), bool)
    is_repeat[order[1:]] = ~np.diff(np.stack([text_ids, high, low])[:, order]).any(
        axis=0
    )
    return Spans(
        text_ids,
        start,
        end,
        high,
        low,
        np.arange(len(text_ids)) < len(sentence_spans[0]),
        is_repeat,
    )


def _character_lengths() -> np.ndarray:
    """Build a lookup table of character lengths by code point, with 0 for whitespace.

    The last entry applies to all higher code points.
    """
    lengths = np.full(_UNSPACED_SCRIPT_RANGES[-1][1] + 2, _WORD_LENGTH, np.uint8)
    for first, last, length in _UNSPACED_SCRIPT_RANGES:
        lengths[first : last + 1] = length
    lengths[
        np.flatnonzero(np.strings.isspace(np.arange(0x3001, dtype="<u4").view("<U1")))
    ] = 0
    return lengths


def _sentence_spans(words: _TokenizedTexts, rule: SpanRule) -> np.ndarray:
    """Return the sorted word ranges of the spans that start or end at each sentence boundary."""
    sentence_ends = [
        match.end() for match in _SENTENCE_END_PATTERN.finditer(words.joined)
    ]
    bounds = np.unique(words.offsets.searchsorted([0, *sentence_ends]))
    indices = np.arange(len(bounds))
    cum_lengths = words.length_before[bounds]
    min_length = _WORD_LENGTH * rule.min_words
    ample_length = _WORD_LENGTH * rule.ample_words
    ends = np.minimum(
        np.maximum(
            indices + rule.span_sentences,
            cum_lengths.searchsorted(cum_lengths + min_length),
        ),
        cum_lengths.searchsorted(cum_lengths + ample_length),
    )
    starts = np.maximum(
        np.minimum(
            indices - rule.span_sentences,
            cum_lengths.searchsorted(cum_lengths - min_length, "right") - 1,
        ),
        cum_lengths.searchsorted(cum_lengths - ample_length, "right") - 1,
    )
    all_starts = np.append(indices, starts)
    all_ends = np.append(ends, indices)
    span_keys = np.unique(
        (all_starts * len(bounds) + all_ends)[
            (all_starts >= 0) & (all_ends < len(bounds))
        ]
    )
    ranges = bounds[np.stack(np.divmod(span_keys, len(bounds)))]
    return ranges[:, words.in_one_text(*ranges)]


def _word_spans(words: _TokenizedTexts, rule: SpanRule) -> np.ndarray:
    """Return ranges of `ample_words` words that start at a chunk boundary and precede another word.

    Boundaries are content-defined, so identical passages split the same way at any position. In each
    window of `_CHUNK_WORDS` bigrams, a boundary falls between the words of the lowest-hashing bigram
    (winnowing; see Schleimer, Wilkerson and Aiken, SIGMOD 2003).
    """
    bigram_hashes = ngram_hashes(word_hashes(words.normalized.split()), 2)
    if len(bigram_hashes) < _CHUNK_WORDS:
        return np.empty((2, 0), np.int64)
    min_offsets = sliding_window_view(bigram_hashes, _CHUNK_WORDS).argmin(axis=1)
    window_starts = np.arange(len(min_offsets))
    is_within_text = words.in_one_text(window_starts, window_starts + _CHUNK_WORDS + 1)
    starts = np.flatnonzero(
        np.bincount((window_starts + min_offsets + 1)[is_within_text])
    )
    cum_lengths = words.length_before
    ends = cum_lengths.searchsorted(
        cum_lengths[starts] + _WORD_LENGTH * rule.ample_words
    )
    return np.stack([starts, ends])[:, words.in_one_text(starts, ends + 1)]
