"""Deduplicate passages in documents using sliding windows of sentences and words.

Duplicate detection shuffles only span hashes and offsets. An aggregation finds the first document
containing each span, and hot keys are sharded when joining back, so a passage can occur in any
fraction of the documents without skewing the join.
"""

from __future__ import annotations

from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from fleetlens.llm.rows import (
    vectorize_row_function,
    map_batches,
    deduplicate_by_id,
    utf8_bytes,
    with_computed_columns,
    wrap_in_row_struct,
)
from fleetlens.llm.spans import SpanRule, find_spans
from fleetlens.scale.files import Location
from fleetlens.scale.hot_keys import stage_counts
from fleetlens.scale.joins import sharded_join
from fleetlens.scale.scratch import scratch_path, stage, stage_with_cleanup
from fleetlens.scale.side_table import SideTable

_HASH_COLUMNS = ("high", "low")
_POSITION_COLUMNS = ("start", "end", "of_sentences")
_ADDED_COLUMNS = ("removed", "n_removed_chars")
# Spans are partitioned by hash on disk. Large inputs are compared in several passes, so that only
# one pass's shuffle files are on disk at a time.
_PARTS, _PASS_BYTES = 4, 256 * 2**20
# Partition for spans already seen in the same document, which need no cross-document comparison.
_INTRA_DOC_REPEATS = -1


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove all but the first occurrence of each span from `docs` (doc_id, text).

    Occurrences are ordered by `doc_id`, then by offset. Adds `removed`, the removed intervals
    (start, end, kind), and `n_removed_chars`, their total length. Intervals are 0-based, half-open
    code point ranges in the original text. The kind is 'sentences' if sentence spans cover the whole
    interval, 'words' if they cover none of it, and 'both' otherwise. A fully duplicated document is
    kept with empty text.

    Null texts and texts too short for a span are unchanged, and long texts are not truncated. Of
    rows with the same ID, only the one with the maximum text is kept. Rows with a null ID are
    neither compared nor changed. Added columns replace input columns of the same name, and empty
    input produces empty output.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    repeats = stage_with_cleanup(
        docs.sparkSession, lambda: _find_repeated_spans(docs, rule)
    )
    df = wrap_in_row_struct(docs, "doc_id", replaced=_ADDED_COLUMNS)
    affected_ids = SideTable.measure(repeats.select("doc_id"))
    if affected_ids.is_small:
        unaffected, affected = (
            df.join(affected_ids.hinted(), "doc_id", how) for how in ("anti", "semi")
        )
        df = affected.join(repeats.hint("merge"), "doc_id").unionByName(
            unaffected, True
        )
    else:
        df = df.join(repeats, "doc_id", "left")
    cleaned = with_computed_columns(
        df,
        [
            expr("if(start IS NULL, X'', binary(row.text))"),
            *map(col, _POSITION_COLUMNS),
        ],
        vectorize_row_function(_remove_spans),
        "rest string, removed array<struct<start: long, end: long, kind: string>>, "
        "n_removed_chars long",
    )
    row = col("row").withField("text", coalesce("rest", "row.text"))
    return cleaned.withColumn("row", row).select("row.*", *_ADDED_COLUMNS)


def _find_repeated_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the sorted positions of duplicate spans, as arrays, for each affected document."""

    def hash_spans(contents: pa.BinaryArray, doc_ids: pa.Array) -> list:
        spans = find_spans(
            [text.decode(errors="replace") for text in contents.to_pylist()], rule
        )
        partition_ids = np.where(spans.is_echo, _INTRA_DOC_REPEATS, spans.low % _PARTS)
        return [
            doc_ids.take(spans.text),
            *(getattr(spans, name) for name in _HASH_COLUMNS + _POSITION_COLUMNS),
            partition_ids,
        ]

    spark = docs.sparkSession
    path = scratch_path(docs.sparkSession, "spans")
    schema = (
        f"doc_id {docs.select('doc_id').dtypes[0][1]}, high long, low long, "
        "start int, end int, of_sentences boolean, part int"
    )
    texts = docs.filter("doc_id IS NOT NULL").select(utf8_bytes("text"), "doc_id")
    writer = map_batches(
        texts, hash_spans, schema, batch_bytes=2**19
    ).write.partitionBy("part")
    writer.options(
        **{f"parquet.enable.dictionary#{column}": "false" for column in _HASH_COLUMNS}
    ).parquet(path)

    spans = spark.read.schema(schema).parquet(path)
    n_bytes = Location(spark, path).n_bytes()
    passes = np.array_split(np.arange(_PARTS), min(1 + n_bytes // _PASS_BYTES, _PARTS))
    cross_doc_repeats = [
        _find_cross_doc_duplicates(spans.filter(col("part").isin(partitions.tolist())))
        for partitions in passes
    ]
    intra_doc_repeats = spans.filter(col("part") == _INTRA_DOC_REPEATS).select(
        "doc_id", *_POSITION_COLUMNS
    )
    positions = sort_array(collect_list(struct(*_POSITION_COLUMNS))).alias("places")
    repeats_by_doc = (
        reduce(DataFrame.union, cross_doc_repeats, intra_doc_repeats)
        .groupBy("doc_id")
        .agg(positions)
    )
    return repeats_by_doc.select(
        "doc_id", *(f"places.{field}" for field in _POSITION_COLUMNS)
    )


def _find_cross_doc_duplicates(spans: DataFrame) -> DataFrame:
    """Stage and return the doc ID and position of each span also found in an earlier document."""
    span_counts = spans.groupBy(*_HASH_COLUMNS).agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_docs")
    )
    shared_spans, hot_keys = stage_counts(
        span_counts.filter("n_docs > 1"), _HASH_COLUMNS, "n_docs"
    )
    duplicates = sharded_join(
        spans, shared_spans, _HASH_COLUMNS, hot_keys, "doc_id"
    ).filter("doc_id > first_id")
    return stage(duplicates.select("doc_id", *_POSITION_COLUMNS))


def _merge_intervals(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans, which must be sorted by start offset."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(
    content: bytes, starts: list | None, ends: list | None, of_sentences: list
) -> tuple:
    """Return the text without the given spans, the removed intervals, and their total length."""
    if starts is None:
        return None, [], 0
    text = content.decode(errors="replace")
    spans = list(zip(starts, ends))
    sentence_intervals = _merge_intervals(list(compress(spans, of_sentences)))[::-1]
    segments, removed, cursor = [], [], 0
    for start, end in _merge_intervals(spans):
        kind = "words"
        while sentence_intervals and sentence_intervals[-1][0] < end:
            kind = "sentences" if sentence_intervals.pop() == [start, end] else "both"
        prefix = text[cursor:start].rstrip()
        words_end = start + len(text[start:end].rstrip())
        gap = text[cursor + len(prefix) : start]
        # If the interval ends a line, remove the whitespace before it and keep the line break.
        if prefix and (
            end == len(text) or "\n" in text[words_end:end] and "\n" not in gap
        ):
            start, end = start - len(gap), words_end
        segments.append(text[cursor:start])
        removed.append((start, end, kind))
        cursor = end
    cleaned_text = "".join(segments) + text[cursor:]
    return cleaned_text, removed, len(text) - len(cleaned_text)
