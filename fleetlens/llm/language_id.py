"""Language identification using one Bloom filter of character n-grams per language.

The filters share hash functions and are stored bit-sliced: each cell holds one bit per language.
A few probes therefore find every language containing an n-gram, regardless of the language count.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    broadcast,
    col,
    create_map,
    desc,
    inline,
    lit,
    row_number,
    xxhash64,
)

from fleetlens.llm.hashing import code_points, ngram_hashes
from fleetlens.llm.rows import vectorize_row_function, utf8_bytes, with_computed_columns
from fleetlens.scale.scratch import scratch_scope, stage

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_ORDERS = (2, 3, 5)
_CELL_BITS, _N_PROBES = 20, 3
_CHARS_PER_CHUNK = 2**16
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages`, most frequent first. Each row of `cells` packs eight filters."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the language matching the most n-grams in the full `text`, and `score`.

        The score is the fraction of n-grams matched, corrected for expected false positives. Ties
        go to the more frequent language. Texts that are null or have no letters get "und" and 0,
        as do all texts if no languages were fitted. Rows are classified independently.
        Existing columns with these names are overwritten, and empty input gives empty output.
        """
        is_letter = _letter_table()
        predict = vectorize_row_function(
            lambda text: self._judge(_normalize_letters(text, is_letter))
        )
        return with_computed_columns(
            docs, [utf8_bytes("text")], predict, "lang_pred string, score double"
        )

    def _judge(self, letters: np.ndarray) -> tuple[str, float]:
        if len(letters) < 3 or not self.languages:
            return UNDETERMINED, 0.0
        mask_counts = np.zeros((len(self.cells), 256))
        n_ngrams = 0
        for start in range(0, len(letters), _CHARS_PER_CHUNK):
            probes = _probe_indices(
                _hash_ngrams(letters, start, start + _CHARS_PER_CHUNK)
            )
            n_ngrams += probes.shape[1]
            for counts, cells in zip(mask_counts, self.cells):
                counts += np.bincount(
                    np.bitwise_and.reduce(cells.take(probes)), minlength=256
                )
        hits = (mask_counts @ _BITS_OF_BYTE).ravel()[: len(self.languages)]
        scores = (hits / n_ngrams - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        scores = scores.clip(0, 1)
        best_idx = scores.argmax()
        return self.languages[best_idx], float(scores[best_idx])


def fit_language_filters(
    docs: DataFrame,
    max_docs: int = 2000,
    min_share: float = 4e-6,
    min_ratio: float = 0.2,
    seed: int = 0,
) -> LanguageFilters:
    """Fit filters on a seeded sample of at most `max_docs` documents (text, lang) per language.

    An n-gram is added to a language's filter if its relative frequency is at least `min_share`,
    which bounds the n-gram count, and at least `min_ratio` times that in any other language, which
    excludes foreign quotations. Null texts and languages are ignored, and duplicates count once.
    """
    labelled = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select(
        "text", "lang"
    )
    doc_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("text").alias("n_docs")
    )
    doc_counts = (
        doc_counts.orderBy(desc("n_docs"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    bits = np.zeros((len(doc_counts), 2**_CELL_BITS // 8), np.uint8)
    languages = tuple(language for language, _ in doc_counts)
    if languages:
        with scratch_scope(docs.sparkSession):
            sample = _sample_per_language(labelled, dict(doc_counts), max_docs, seed)
            ngrams_by_lang = _typical_ngrams(sample, min_share, min_ratio).groupBy(
                "lang"
            )
            for row in ngrams_by_lang.applyInArrow(
                _build_bloom_filter, "lang string, bits binary"
            ).collect():
                bits[languages.index(row.lang)] = np.frombuffer(row.bits, np.uint8)
    filter_groups = (bits[start : start + 8] for start in range(0, len(bits), 8))
    cells = np.array(
        [
            np.packbits(np.unpackbits(group, axis=1), axis=0)[0]
            for group in filter_groups
        ]
    )
    fill_ratios = np.bitwise_count(bits).mean(axis=1) / 8
    return LanguageFilters(languages, cells, fill_ratios**_N_PROBES)


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], max_docs: int, seed: int
) -> DataFrame:
    """Sample each language's distinct texts by lowest hash, prefiltering to limit the shuffle."""
    n_docs = create_map(*(lit(item) for entry in doc_counts.items() for item in entry))
    sample_key = xxhash64(lit(seed), "text") / 2.0**64 + 0.5
    candidates = labelled.filter(
        sample_key * n_docs[col("lang")] <= 1.25 * max_docs
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    sample = candidates.withColumn("place", rank).filter(col("place") <= max_docs)
    return sample.drop("place").repartition(
        labelled.sparkSession.sparkContext.defaultParallelism
    )


def _typical_ngrams(sample: DataFrame, min_share: float, min_ratio: float) -> DataFrame:
    is_letter = _letter_table()

    def count_ngrams(text: bytes) -> tuple:
        letters = _normalize_letters(text, is_letter)
        return np.unique(
            _hash_ngrams(letters, 0, len(letters)).view(np.int64), return_counts=True
        )

    schema = "ngram array<long>, n array<long>"
    doc_ngrams = with_computed_columns(
        sample, [utf8_bytes("text")], vectorize_row_function(count_ngrams), schema
    )
    exploded = doc_ngrams.select("lang", inline(arrays_zip("ngram", "n")))
    counts = stage(exploded.groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    # Safe to broadcast: one row per language, so at most MAX_LANGUAGES rows.
    totals = broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    return (
        counts.join(totals, "lang")
        .withColumn("share", col("n") / col("total"))
        .filter(col("share") >= min_share)
        .withColumn("greatest", F.max("share").over(Window.partitionBy("ngram")))
        .filter(col("share") >= min_ratio * col("greatest"))
        .select("lang", "ngram")
    )


def _build_bloom_filter(ngrams: pa.Table) -> pa.Table:
    bits = np.zeros(2**_CELL_BITS, bool)
    bits[_probe_indices(ngrams["ngram"].to_numpy().view(np.uint64))] = True
    return pa.table({"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})


def _letter_table() -> np.ndarray:
    """Return a boolean lookup table marking which code points are letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _normalize_letters(text: bytes, is_letter: np.ndarray) -> np.ndarray:
    """Return lowercase letter code points, with a single 0 before, between and after words."""
    chars = code_points(f" {text.decode(errors='replace').lower()} ")
    in_word = is_letter.take(chars)
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[0] = True
    return (chars * in_word)[keep_mask].astype(np.uint64)


def _hash_ngrams(letters: np.ndarray, start: int, end: int) -> np.ndarray:
    """Hash the n-grams that begin at positions in [start, end)."""
    return np.concatenate(
        [ngram_hashes(letters[start : end + n - 1], n) for n in _NGRAM_ORDERS]
    )


def _probe_indices(hashes: np.ndarray) -> np.ndarray:
    """Return each n-gram's cell indices, one row per probe, from disjoint bits of its hash."""
    probes = hashes.view(np.int64) >> _CELL_BITS * np.arange(_N_PROBES)[:, None]
    probes &= 2**_CELL_BITS - 1
    return probes
