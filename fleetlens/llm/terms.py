"""Compute term frequencies for a batch of texts."""

from __future__ import annotations

from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _build_folding_table(term_chars: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII not in `term_chars` to spaces."""
    table = (
        code if code > 127 or chr(code) in term_chars else ord(" ")
        for code in range(256)
    )
    return bytes(table).lower()


WORDS_FOLDING = _build_folding_table(ascii_letters)
WORDS_AND_NUMBERS_FOLDING = _build_folding_table(ascii_letters + digits)


class TermCounts(NamedTuple):
    """Sparse term frequencies, sorted by `term` (an index into `vocabulary`), then `text` index."""

    vocabulary: pa.BinaryArray
    term: np.ndarray
    text: np.ndarray
    count: np.ndarray


def count_terms(texts: pa.BinaryArray, folding_table: bytes) -> TermCounts:
    """Tokenize UTF-8 texts with `folding_table` and count the terms in each. Nulls are not allowed."""
    normalized = pa.array(
        [text.translate(folding_table) for text in texts.to_pylist()], pa.binary()
    )
    tokens = pc.split_pattern(normalized, b" ")
    is_term = pc.greater(pc.binary_length(tokens.flatten()), 0)
    terms = tokens.flatten().filter(is_term).dictionary_encode()
    text_ids = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
    cell_keys = terms.indices.to_numpy().astype(np.int64) * len(texts) + text_ids
    cell_keys, counts = np.unique(cell_keys, return_counts=True)
    return TermCounts(terms.dictionary, *np.divmod(cell_keys, len(texts)), counts)
