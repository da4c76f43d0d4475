"""Exact BM25 top-k search using term-at-a-time evaluation with limited accumulators.

The index is partitioned by document: each row is a segment, an inverted index over a few megabytes
of text. Postings are never shuffled, and a term that occurs in every document causes no task skew.
Spark aggregates the corpus statistics, broadcasts the weighted queries to the segments, and merges
the top documents from each task.

Within a segment, terms are processed rarest first. Once the remaining terms together cannot raise a
new document to the k-th partial score, no more accumulators are created and the existing ones are
scored exactly (the "continue" strategy of Moffat and Zobel, TOIS 1996, with a safe bound).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from fleetlens.llm.rows import (
    vectorize_row_function,
    map_batches,
    named,
    deduplicate_by_id,
    utf8_bytes,
    with_computed_columns,
)
from fleetlens.llm.terms import WORDS_AND_NUMBERS_FOLDING, count_terms
from fleetlens.scale.files import Location
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.ordering import global_running_sum
from fleetlens.scale.scratch import (
    save_table,
    scratch_path,
    scratch_scope,
    stage_with_metrics,
)
from fleetlens.scale.side_table import SideTable

# `holders` and `counts` store the concatenated posting lists of all terms as 32-bit integers.
_SEGMENT_SCHEMA = (
    "n_docs long, n_terms long, doc_ids array<long>, lengths array<long>, "
    "terms array<binary>, n_holders array<long>, holders binary, counts binary"
)
# Spark reads thousands of rows per batch within a row group, so store one segment per row group.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores and ranks do not depend on summation order.

    A term's IDF weight is floor(1000 ln((2N + 2) / (2 df + 1))). It is multiplied by the saturated
    term frequency in millionths. `k1` is given in tenths and `b` in percent.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def damping(self, lengths: list[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalization, added to 1000 * tf in the denominator."""
        relative_lengths = [
            self.b_percent * length * n_docs // n_terms for length in lengths
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )


class Postings(NamedTuple):
    """A query term's postings in a segment: sorted document indices and their unweighted scores."""

    holders: np.ndarray
    impacts: np.ndarray
    weight: int
    peak: int


@dataclass(frozen=True)
class LexicalIndex:
    """A full-text inverted index.

    Terms are runs of ASCII letters, digits and characters from any other script. Only ASCII letters
    are lowercased.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 8 * 2**20
    ) -> LexicalIndex:
        """Index documents (doc_id, text) in a new directory, by default a job-scoped scratch path.

        Null texts have no terms, and documents without terms are excluded from statistics and
        results. Rows with a null id are dropped. Duplicate ids are resolved by keeping the maximum
        `text`. Other columns are ignored, and empty input gives an empty index.
        """
        docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
        texts = deduplicate_by_id(docs, "doc_id", "text").select(
            utf8_bytes("text"), "doc_id"
        )
        segments = map_batches(texts, _build_segment, _SEGMENT_SCHEMA, segment_bytes)
        path = path or scratch_path(docs.sparkSession, "index")
        return cls(save_table(segments, path, **_SINGLE_ROW_GROUP_OPTIONS))

    @classmethod
    def open(cls, spark: SparkSession, *paths: str) -> LexicalIndex:
        """Load existing indexes as a single index. They must cover disjoint sets of documents."""
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(*paths))

    def search(
        self,
        queries: DataFrame,
        k: int = 50,
        query_id: str = "item_id",
        ranking: Bm25 = Bm25(),
        block_bytes: int = 4 * 2**20,
    ) -> DataFrame:
        """Return the top `k` documents per query (id, text), with a 1-based `rank` and a `score`.

        Repeated query terms count once. Only positive scores are returned, and ties are broken by
        ascending `doc_id`. Queries with a null id or no indexed terms return no rows. Duplicate
        query ids are resolved by keeping the maximum `text`. Other columns are ignored.

        The index is scanned once per query block of about `block_bytes`. Regardless of the number
        of queries, only one block is in memory at a time and only the results remain on disk.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        valid_queries = queries.select(named(query_id).alias("query"), "text").dropna(
            subset="query"
        )
        n_docs, n_terms = self.segments.selectExpr(
            "sum(n_docs)", "sum(n_terms)"
        ).first()
        schema = StructType(
            [
                valid_queries.schema["query"],
                *StructType.fromDDL("doc_id long, score long"),
            ]
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "doc_id")
        )

        path = scratch_path(spark, "matches")
        with scratch_scope(spark):
            weighted_queries = self._weighted(
                deduplicate_by_id(valid_queries, "query", "text"), n_docs or 0
            )
            for block in _iter_query_blocks(weighted_queries, k, block_bytes):
                broadcast_queries = spark.sparkContext.broadcast(
                    block.toArrow().combine_chunks()
                )
                candidates = self._best_of_tasks(
                    broadcast_queries, schema, k, ranking, n_docs, n_terms
                )
                top_k = candidates.withColumn("rank", rank).filter(col("rank") <= k)
                try:
                    top_k.write.parquet(path, "append")
                finally:
                    broadcast_queries.destroy()
        results = spark.read.schema(top_k.schema).parquet(path)
        return results.select(col("query").alias(query_id), "rank", "doc_id", "score")

    def _weighted(self, queries: DataFrame, n_docs: int) -> DataFrame:
        """Return each `query` with its scoring `terms`, rarest first, and their IDF `weights`."""
        tokenized = with_computed_columns(
            queries,
            [utf8_bytes("text")],
            vectorize_row_function(
                lambda text: (
                    list({*text.translate(WORDS_AND_NUMBERS_FOLDING).split()}),
                )
            ),
            "terms array<binary>",
        )
        query_terms = SideTable.measure(
            tokenized.select("query", explode("terms").alias("term"))
        )
        idf_expr = (
            f"floor(1000 * ln({2 * n_docs + 2}D / (2 * sum(n_holders) + 1))) AS weight"
        )
        doc_freqs = self.segments.select(inline(arrays_zip("terms", "n_holders")))
        doc_freqs = doc_freqs.withColumnRenamed("terms", "term")
        if query_terms.is_small:
            doc_freqs = doc_freqs.join(
                query_terms.select("term").hinted(), "term", "left_semi"
            )
        weights = SideTable.measure(
            doc_freqs.groupBy("term").agg(expr(idf_expr)).filter("weight > 0")
        )
        sorted_terms = sort_array(collect_list(struct("weight", "term")), asc=False)
        weighted_terms = lookup_join(query_terms.rows, weights, ["term"], "query")
        terms_by_query = weighted_terms.groupBy("query").agg(
            sorted_terms.alias("known")
        )
        return terms_by_query.selectExpr(
            "query", "known.term AS terms", "known.weight AS weights"
        )

    def _best_of_tasks(
        self,
        broadcast_queries: Broadcast,
        schema: StructType,
        k: int,
        ranking: Bm25,
        n_docs: int,
        n_terms: int,
    ) -> DataFrame:
        """Return each task's top `k` documents for every query in the broadcast block."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = broadcast_queries.value
            if not len(queries):
                return
            top_k = [np.empty((2, 0), np.int64)] * len(queries)
            for segment in (
                row for batch in batches for row in batch.to_struct_array()
            ):
                doc_ids = segment["doc_ids"].values.to_numpy()
                length_norms = ranking.damping(
                    segment["lengths"].as_py(), n_docs, n_terms
                )
                for query_idx, terms in enumerate(
                    _iter_query_postings(segment, length_norms, queries)
                ):
                    min_score = (
                        top_k[query_idx][1, -1] if top_k[query_idx].shape[1] == k else 1
                    )
                    doc_indices, scores = score_top_k_candidates(
                        terms, len(doc_ids), k, min_score
                    )
                    merged = np.hstack(
                        [top_k[query_idx], [doc_ids[doc_indices], scores]]
                    )
                    top_k[query_idx] = merged[
                        :, np.lexsort((merged[0], -merged[1]))[:k]
                    ]
            query_indices = np.repeat(
                np.arange(len(top_k)), [hits.shape[1] for hits in top_k]
            )
            columns = [queries["query"].take(query_indices), *np.hstack(top_k)]
            yield from pa.table(columns, ["query", "doc_id", "score"]).to_batches()

        return self.segments.mapInArrow(search_partition, schema)


def score_top_k_candidates(
    terms: list[Postings], n_docs: int, k: int, min_score: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and exact scores for a superset of the top `k` scoring at least `min_score`."""
    max_remaining_score, terms = (
        sum(term.weight * term.peak for term in terms),
        terms[::-1],
    )
    partial_scores = np.zeros(n_docs, np.int64)
    # Use >= because a new document with an equal score can still win the tie-break on id.
    while terms and max_remaining_score >= min_score:
        term = terms.pop()
        partial_scores[term.holders] += term.weight * term.impacts
        max_remaining_score -= term.weight * term.peak
        if len(top_scores := partial_scores[partial_scores > min_score]) >= k:
            min_score = np.partition(top_scores, -k)[-k]

    doc_indices = np.flatnonzero(partial_scores + max_remaining_score >= min_score)
    scores = partial_scores[doc_indices]
    for term in terms if len(doc_indices) else ():
        positions = term.holders.searchsorted(doc_indices).clip(
            max=len(term.holders) - 1
        )
        scores += (
            term.weight
            * term.impacts[positions]
            * (term.holders[positions] == doc_indices)
        )
    return doc_indices, scores


def _build_segment(texts: pa.BinaryArray, doc_ids: pa.Int64Array) -> list:
    term_counts = count_terms(texts, WORDS_AND_NUMBERS_FOLDING)
    lengths = np.bincount(term_counts.text, term_counts.count, len(texts)).astype(
        np.int64
    )
    array_columns = (
        doc_ids,
        lengths,
        term_counts.vocabulary,
        np.bincount(term_counts.term),
    )
    return [
        [np.count_nonzero(lengths)],
        [lengths.sum()],
        *(
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in array_columns
        ),
        *(
            [values.astype("<i4").tobytes()]
            for values in (term_counts.text, term_counts.count)
        ),
    ]


def _iter_query_postings(
    segment: pa.StructScalar, length_norms: np.ndarray, queries: pa.Table
) -> Iterator[list[Postings]]:
    """Yield the posting lists for each query, skipping terms that are not in the segment."""
    doc_indices, term_freqs = (
        np.frombuffer(segment[name].as_buffer(), "<i4")
        for name in ("holders", "counts")
    )
    term_freqs = term_freqs.astype(np.int64)
    impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
    ends = segment["n_holders"].values.to_numpy().cumsum()
    starts = np.concatenate([[0], ends])[:-1]
    max_impacts = np.maximum.reduceat(impacts, starts)

    query_terms = pc.list_flatten(queries["terms"])
    term_indices = iter(pc.index_in(query_terms, segment["terms"].values).to_pylist())
    for weights in queries["weights"].to_pylist():
        yield [
            Postings(
                doc_indices[starts[i] : ends[i]],
                impacts[starts[i] : ends[i]],
                weight,
                max_impacts[i],
            )
            for weight, i in zip(weights, term_indices)
            if i is not None
        ]


def _iter_query_blocks(
    queries: DataFrame, k: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield query blocks whose size, including results, exceeds `block_bytes` by at most one query.

    Always yields at least one block. Each block has its own directory, so no query is read twice.
    """
    estimated_bytes = expr(
        f"aggregate(terms, 16L * {k}, (total, term) -> total + length(term) + 12)"
    )
    sized_queries, metrics = stage_with_metrics(
        queries.withColumn("size", estimated_bytes), total=F.sum("size")
    )
    if (metrics["total"] or 0) <= block_bytes:
        yield sized_queries
        return
    spark = queries.sparkSession
    with_running_size = global_running_sum(sized_queries, ["query"], "size")
    with_block_id = with_running_size.withColumn(
        "block", expr(f"(running - size) div {block_bytes}")
    )
    blocks_dir = Location(spark, scratch_path(spark, "blocks"))
    with_block_id.write.parquet(blocks_dir.path, partitionBy="block")
    for name in blocks_dir.children("block=*"):
        yield spark.read.schema(sized_queries.schema).parquet(
            f"{blocks_dir.path}/{name}"
        )
