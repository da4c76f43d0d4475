"""Load the agents' JSON lines into the daily indices."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from fleetlens.operators.feed import keep_latest_documents, parse_feed, rejected_lines
from fleetlens.scale.joins import measure_keys
from fleetlens.scale.scratch import run_concurrently, stage
from fleetlens.scale.side_table import SideTable
from fleetlens.sources.documents import DocumentStore
from fleetlens.sources.editions import following_editions
from fleetlens.sources.table import Table

log = logging.getLogger(__name__)


class FeedCounts(NamedTuple):
    """Counts of valid and invalid lines, which sum to the total number of input lines."""

    n_valid: int
    n_invalid: int


def _quarantine_rejected(parsed: DataFrame, quarantine: Table) -> FeedCounts:
    quarantine.add_missing(rejected_lines(parsed), ["line_id"])
    counts = FeedCounts(
        *parsed.selectExpr("count_if(reason IS NULL)", "count(reason)").first()
    )
    log.info("feed: %d valid and %d invalid lines", *counts)
    return counts


def quarantine_feed(lines: DataFrame, quarantine: Table) -> FeedCounts:
    """Validate lines without loading them, and quarantine invalid ones with a rejection reason."""
    validated = parse_feed(lines).select("line_id", "received_at", "reason", "payload")
    return _quarantine_rejected(stage(validated), quarantine)


def ingest_feed(
    lines: DataFrame,
    store: DocumentStore,
    quarantine: Table,
    corrections: Table | None = None,
) -> FeedCounts:
    """Store the latest version of each document, and quarantine invalid lines.

    All tables are written by key, so the load is idempotent. New documents are appended, but
    updating an existing one requires a new edition of the store. A load that runs every few
    minutes therefore queues updates in `corrections` for `merge_corrections`. A version that
    supersedes a pending correction is also queued, or the older one would win at the merge.
    """

    @following_editions
    def load() -> None:
        if corrections is None:
            store.merge(keep_latest_documents(parsed))
            return
        documents = stage(keep_latest_documents(parsed))
        # Read corrections first: a concurrent merge moves rows from there to the store, never back.
        superseding_ids = _ids_superseding_pending(documents, corrections)
        existing = stage(store.find(documents))
        changed_ids = existing.exceptAll(documents.select(existing.columns)).select(
            "doc_id"
        )
        store.table.append(documents.join(existing, "doc_id", "left_anti"))
        deferred_updates = documents.join(
            changed_ids.union(superseding_ids), "doc_id", "left_semi"
        )
        if corrections.add_missing(stage(deferred_updates), ["line_id"]):
            log.info(
                "feed: corrections wait in %s for the next merge", corrections.path
            )

    parsed = stage(parse_feed(lines))
    counts, _ = run_concurrently(
        lines.sparkSession, lambda: _quarantine_rejected(parsed, quarantine), load
    )
    return counts


def _ids_superseding_pending(documents: DataFrame, corrections: Table) -> DataFrame:
    """Return the ids of documents that currently have an earlier version in `corrections`."""
    pending = corrections.read().selectExpr(
        "doc_id AS waiting_id", "line_id AS waiting_line"
    )
    supersedes = expr("doc_id = waiting_id AND line_id > waiting_line")
    return documents.join(pending, supersedes, "left_semi").select("doc_id")


def enqueue_corrections(lines: DataFrame, corrections: Table) -> None:
    """Queue the latest valid version of each document, new or existing, for `merge_corrections`."""
    corrections.add_missing(
        stage(keep_latest_documents(stage(parse_feed(lines)))), ["line_id"]
    )


def merge_corrections(
    corrections: Table,
    store: DocumentStore,
    before_merge: Callable[[DataFrame], object] | None = None,
) -> None:
    """Upsert the latest pending version of each document, then dequeue the processed corrections.

    `before_merge` is called with those documents while the store still holds their old versions.
    """
    pending = corrections.read()
    line_ids = measure_keys(pending.select("line_id"))
    if not line_ids.facts["n"]:
        return
    documents = stage(keep_latest_documents(pending.withColumn("reason", lit(None))))
    if before_merge:
        before_merge(documents)
    store.merge(documents)
    corrections.republish(
        lambda df: df.join(line_ids.hinted(), "line_id", "left_anti"),
        f"merged {line_ids.facts['checksum']}",
        shuffles=not line_ids.is_small,
    )


def merge_feed(
    lines: DataFrame, store: DocumentStore, *columns: str | Column
) -> DataFrame:
    """Upsert valid lines by id and return the merged store, with each document's `action`.

    Replacements are atomic, so a document that moves between days is never in both or neither.
    If `columns` are given, only they and `doc_id` are selected, to avoid joining full documents.
    """
    documents = stage(keep_latest_documents(stage(parse_feed(lines))))
    replaced = store.merge(documents).withColumn("action", lit("replaced"))
    upserted = documents.select("doc_id").join(replaced, "doc_id", "left")
    actions = SideTable.measure(upserted.fillna({"action": "inserted"}))
    merged = store.read().select("doc_id", *columns) if columns else store.read()
    return merged.join(actions.hinted(), "doc_id", "left").fillna({"action": "kept"})
