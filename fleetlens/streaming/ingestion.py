"""Ingest the agents' JSON lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.feed import keep_earliest_documents, parse_feed, rejected_lines
from fleetlens.scale.scratch import run_concurrently, stage
from fleetlens.sources.documents import DocumentStore
from fleetlens.sources.table import Table
from fleetlens.streaming.runner import ROCKSDB_STATE_CONF, MicroBatch, Runner


def delivery_ledger(spark: SparkSession, path: str) -> Table:
    """Return the table that records the source line of each ingested document."""
    return Table(spark, path, "doc_id string, line_id bigint, received_at timestamp")


def stream_ingest_feed(
    lines: DataFrame,
    runner: Runner,
    store: DocumentStore,
    quarantine: Table,
    ledger: Table,
) -> StreamingQuery:
    """Append the first valid occurrence of each document, and quarantine invalid lines.

    Spark's state store identifies new IDs, so deduplication reads no stored rows. `dropDuplicates`
    keeps an arbitrary row within a micro-batch rather than the earliest, so only the IDs are
    deduplicated and then unioned with the parsed lines.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        staged_df = stage(batch_df)
        parsed_df = staged_df.filter("line_id IS NOT NULL")
        new_ids_df = staged_df.filter("line_id IS NULL")
        new_documents_df = stage(
            keep_earliest_documents(parsed_df).join(new_ids_df, "doc_id", "left_semi")
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: batch.append(store.table, new_documents_df, ["doc_id"]),
            lambda: batch.append(ledger, new_documents_df, ["line_id"]),
            lambda: batch.append(quarantine, rejected_lines(parsed_df), ["line_id"]),
        )

    parsed_df = parse_feed(lines)
    new_ids_df = parsed_df.selectExpr(
        "if(reason IS NULL, doc_id, NULL) AS doc_id"
    ).dropDuplicates()
    combined_df = parsed_df.unionByName(new_ids_df, allowMissingColumns=True)
    return runner.start(combined_df, write_batch, conf=ROCKSDB_STATE_CONF)
