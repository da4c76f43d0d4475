"""Build a mixed, tokenized training corpus from raw documents.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Stage outputs are written to Parquet, so executor loss recomputes at most one stage.
Stages read only the five `COLUMNS`, drop any others, and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fleetlens.llm.jaccard_join import remove_near_duplicates
from fleetlens.llm.language_id import UNDETERMINED, fit_language_filters
from fleetlens.llm.mixing import cyclic_weights, mix_sources
from fleetlens.llm.queries import (
    MAX_EPOCHS,
    SOURCE_WEIGHTS,
    is_held_out,
    read_table,
    tokenize_and_verify,
)
from fleetlens.llm.span_dedup import remove_repeated_spans
from fleetlens.scale.scratch import stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match no language in the corpus.

    Language filters are fitted on labeled documents. If there are none, every document containing
    a letter is kept. Null and empty texts are removed, and duplicate rows are treated identically.
    Extra columns are dropped.
    """
    filters = fit_language_filters(docs.filter(~is_held_out()))
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*COLUMNS)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return filters.identify(docs.select(*COLUMNS)).filter(is_known).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster.

    Rows with no id or no words are kept. Rows that share an id are deduplicated to one.
    Extra columns are dropped.
    """
    return remove_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each repeated span, and drop documents left blank.

    Documents with nothing removed, including null or empty texts, pass through unchanged.
    Rows that share an id are deduplicated to one. Extra columns are dropped.
    """
    is_unchanged = col("n_removed_chars") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    deduplicated = remove_repeated_spans(docs.select(*COLUMNS))
    filtered = deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight.

    Upsampling emits one identical row per copy. Null and empty texts count as zero words, and
    duplicate input rows are counted separately. Extra columns are dropped.
    """
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(docs.select(*COLUMNS), weights, max_epochs=MAX_EPOCHS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute packed token ids and verification digests for every row, including duplicates.

    Null text is treated as empty. Extra columns are dropped.
    """
    return tokenize_and_verify(docs.select(*COLUMNS))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
