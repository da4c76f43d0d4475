"""Queries that run each operator with its production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html), `embeddings` (vec_id, embedding, label) and `benchmark` (item_id,
text).
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from fleetlens.llm.bpe import BytePairCodec
from fleetlens.llm.embedding_dedup import find_near_duplicate_vectors
from fleetlens.llm.html_extraction import extract_text
from fleetlens.llm.jaccard_join import jaccard_components
from fleetlens.llm.language_id import fit_language_filters
from fleetlens.llm.lexical_search import LexicalIndex
from fleetlens.llm.license_scan import scan_licenses
from fleetlens.llm.mixing import cyclic_weights, plan_mix
from fleetlens.llm.quality_attention import AttentionQualityModel
from fleetlens.llm.quality_rules import NgramQualityModel
from fleetlens.llm.source_divergence import source_divergence
from fleetlens.llm.span_dedup import remove_repeated_spans
from fleetlens.llm.warc import read_warc, write_warc
from fleetlens.scale.scratch import scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
GOOD_SCORE = 0.7
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Placeholder, since the pages table has no fetch timestamp.
_UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% test split held out from training."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def tokenize_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace each text with its token IDs and SHA-256 digests of the IDs and the decoded text."""
    codec = BytePairCodec.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return codec.round_trip(docs).withColumns(digests).drop("text", "decoded")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents")
    mix = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MAX_EPOCHS)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors within each label into connected components at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which documents pass the count-based rules and the n-gram model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = NgramQualityModel.fit(docs, read_table(spark, folder, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return model.judge(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", "probability"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return tokenize_and_verify(docs).drop("token_ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return extracted.drop("html")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using filters fitted without the held-out documents."""
    docs = read_table(spark, folder, "documents")
    filters = fit_language_filters(docs.filter(~is_held_out()))
    predictions = filters.identify(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components at five-word shingle Jaccard similarity >= 0.8."""
    return jaccard_components(read_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen spans from each document and report their positions."""
    return remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, then read back the record metadata."""
    archive_path = scratch_path(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), archive_path, _UNKNOWN_TIME)
    records = read_warc(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a network trained without the held-out labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    scored = AttentionQualityModel.fit(docs, labels).score(docs)
    predicted = (col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve the top 50 documents per benchmark item for contamination review."""
    index = LexicalIndex.build(read_table(spark, folder, "documents"))
    return index.search(read_table(spark, folder, "benchmark"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's divergence from others in its language and its top ten distinctive terms."""
    return source_divergence(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licenses in each document from name mentions and standard notices."""
    return scan_licenses(read_table(spark, folder, "documents"))
