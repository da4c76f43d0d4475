"""Draw a size-bounded sample of labelled documents for training a quality model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, length, lit, xxhash64

from fleetlens.llm.rows import BatchFunction, utf8_bytes, with_computed_columns


@dataclass(frozen=True)
class TrainingSample:
    """A seeded sample of untruncated documents, capped at `max_docs` and `max_bytes` of total text."""

    max_docs: int = 4000
    max_bytes: int = 12 * 2**20
    seed: int = 0

    def features(
        self, docs: DataFrame, labels: DataFrame, feature_fn: BatchFunction, schema: str
    ) -> pa.Table:
        """Collect the sample's `quality` labels and features in an order determined by the seed.

        Expects `docs` (doc_id, text) and `labels` (doc_id, quality). `feature_fn` runs on the
        executors. Conflicting labels and labels other than 0 and 1 are ignored. Duplicate rows are
        counted once.
        """
        valid_labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(avg("quality").cast("double").alias("quality"))
            .filter("quality IN (0, 1)")
        )
        sample_key = xxhash64(lit(self.seed), "doc_id", "text").alias("draw")
        doc_sizes = docs.select(
            "doc_id", sample_key, length(utf8_bytes("text")).alias("n_bytes")
        )
        candidates = (
            doc_sizes.join(valid_labels, "doc_id")
            .select("draw", "quality", "n_bytes")
            .distinct()
        )
        sampled_rows, remaining_bytes = [], self.max_bytes
        for row in candidates.orderBy("draw").limit(self.max_docs).collect():
            if row.n_bytes <= remaining_bytes:
                sampled_rows.append((row.draw, row.quality))
                remaining_bytes -= row.n_bytes
        sampled_labels = broadcast(
            docs.sparkSession.createDataFrame(sampled_rows, "draw long, quality double")
        )
        texts = docs.select(sample_key, "text").join(sampled_labels, "draw").distinct()
        featurized = with_computed_columns(
            texts, [utf8_bytes("text")], feature_fn, schema
        )
        return featurized.drop("text").toArrow().sort_by("draw")


def sigmoid[T: (float, np.ndarray)](logits: T) -> T:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
