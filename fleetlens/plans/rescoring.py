"""Incrementally update the score history for new, late-arriving and corrected documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
    zip_with,
)

from fleetlens.functions.scores import SCORE_COLUMN_BY_SET
from fleetlens.functions.times import minute_of
from fleetlens.operators.samples import is_monitored
from fleetlens.operators.scoring import (
    combine_scores,
    score_all_sets,
    to_score_documents,
)
from fleetlens.scale.joins import lookup_join, measure_keys, filter_by_keys
from fleetlens.scale.scratch import stage, stage_with_metrics
from fleetlens.scale.side_table import SideTable
from fleetlens.sources.batch import Batch
from fleetlens.sources.scores import KEY_COLUMNS, ScoreStore, lowest_score_document

# Score changes within this tolerance are still stored, but are not reported as revised.
TOLERANCE = 1e-9


def rescore_changed_minutes(
    updates: DataFrame,
    documents: DataFrame,
    models: DataFrame,
    store: ScoreStore,
    today: date,
) -> DataFrame:
    """Update the score store to reflect `documents` with `updates` upserted by id.

    Only host-minutes containing the old or new version of an updated document are rescored, and
    no alerts are raised. Revised score documents keep their run day, and added ones get `today`.
    Returns each minute's `change` ('added', 'revised' or 'withdrawn') with its six scores before
    and after.

    Call this before merging the documents, while their previous host-minutes are still known.
    A failure at any point can then be recovered by rerunning both steps.
    """
    updated_ids = measure_keys(updates.select("doc_id"))
    updates = updates.select(documents.columns)
    versions = updates.union(filter_by_keys(documents, updated_ids)).filter(
        is_monitored()
    )
    affected = Batch.stage(
        versions.select("hostname", minute_of("ts").alias("ts")).distinct(), "ts"
    )
    affected_keys = SideTable.measure(affected.rows)

    pruned_docs = documents.filter(
        col("index_day").isin(*map(date.fromisoformat, affected.days))
    )
    affected_docs = lookup_join(
        pruned_docs.withColumn("minute", minute_of("ts")),
        affected_keys.select("hostname", "ts AS minute"),
        ["hostname", "minute"],
        "doc_id",
        "left_semi",
    )
    unchanged = affected_docs.join(updated_ids.hinted(), "doc_id", "left_anti").select(
        documents.columns
    )
    merged = stage(unchanged.union(updates))
    new_scores = combine_scores(score_all_sets(merged, models, mark_latest=True))

    stored = store.around(affected).join(
        affected_keys.hinted(), KEY_COLUMNS, "left_semi"
    )
    old_scores = stored.groupBy(KEY_COLUMNS).agg(lowest_score_document().alias("old"))
    run_day = coalesce("old.run_day", lit(today))
    joined, metrics = stage_with_metrics(
        new_scores.join(old_scores, KEY_COLUMNS, "full").withColumn("run_day", run_day),
        n_outdated=count_if(_is_outdated()),
        checksum=F.sum(
            xxhash64(*KEY_COLUMNS, "run_day", *SCORE_COLUMN_BY_SET.values()).cast(
                "decimal(38)"
            )
        ),
    )
    rescored = to_score_documents(
        joined.filter("all_score IS NOT NULL"), col("run_day")
    )
    revision = f"rescore {metrics['checksum']}" if metrics["n_outdated"] else None
    store.replace_minutes(affected, rescored, revision)
    return _classify_changes(joined)


def _is_outdated() -> Column:
    """Return whether a minute has stored scores that do not exactly match its new scores."""
    scores_match = " AND ".join(
        f"old.{name} <=> {name}" for name in SCORE_COLUMN_BY_SET.values()
    )
    return expr(f"old IS NOT NULL AND NOT ({scores_match})")


def _classify_changes(minutes: DataFrame) -> DataFrame:
    def score_array_sql(prefix: str) -> str:
        scores = ", ".join(prefix + name for name in SCORE_COLUMN_BY_SET.values())
        return f"if({prefix}all_score IS NULL, NULL, array({scores}))"

    max_delta = array_max(
        zip_with("old_scores", "new_scores", lambda old, new: F.abs(new - old))
    )
    change_type = (
        when(col("old_scores").isNull(), "added")
        .when(col("new_scores").isNull(), "withdrawn")
        .when(max_delta > TOLERANCE, "revised")
    )
    compared = minutes.selectExpr(
        *KEY_COLUMNS,
        f"{score_array_sql('old.')} AS old_scores",
        f"{score_array_sql('')} AS new_scores",
    )
    changes = compared.select(
        *KEY_COLUMNS, change_type.alias("change"), "old_scores", "new_scores"
    )
    return changes.filter("change IS NOT NULL")
