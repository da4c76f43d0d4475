"""Reports on stored alerts and their underlying scores and metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from fleetlens.functions.scores import unpivot_feature_sets
from fleetlens.functions.times import (
    MINUTE,
    add_seconds,
    timestamp_literal,
    minute_of,
    utc_date,
)
from fleetlens.operators.align import with_all_set
from fleetlens.operators.hosts import restrict_to_hosts
from fleetlens.operators.samples import select_features
from fleetlens.operators.scaler import apply_scaler
from fleetlens.operators.scoring import attach_models, score_samples
from fleetlens.operators.series import SERIES_KEYS
from fleetlens.policy import ALERT_THRESHOLD, SCORING_MINUTES
from fleetlens.registry import ALL, METRICSETS
from fleetlens.scale.copies import repeat_rows
from fleetlens.scale.hot_keys import find_hot_keys
from fleetlens.scale.ordering import running_max, global_running_sum
from fleetlens.scale.scratch import stage

_ALERT_COLUMNS = ["hostname", "feature", "status", "score", "datetime"]


def alert_history(alerts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return all alerts from `start` to `end`, numbered newest first, for the admin dashboard."""
    in_period = alerts.filter(
        col("datetime").between(timestamp_literal(start), timestamp_literal(end))
    )
    sort_order = [desc("datetime"), "score", "hostname", "feature", "status"]
    running_counts = global_running_sum(
        in_period.groupBy(*_ALERT_COLUMNS).count(), sort_order, "count"
    )
    return repeat_rows(running_counts, "count").selectExpr(
        "running - copy AS position", *_ALERT_COLUMNS
    )


def top_alerting_hosts(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top hosts by alert count, breaking ties by lowest score, then hostname."""
    daily_host_stats = (
        alerts.filter("datetime IS NOT NULL")
        .groupBy(utc_date("datetime").alias("day"), "hostname")
        .agg(
            count("*").alias("n_alerts"),
            count_distinct("feature").cast("int").alias("n_sets"),
            F.min("score").alias("min_score"),
        )
    )
    rank_window = Window.partitionBy("day").orderBy(
        desc("n_alerts"), "min_score", "hostname"
    )
    ranked = daily_host_stats.select(
        "day",
        row_number().over(rank_window).alias("position"),
        *daily_host_stats.columns[1:],
    )
    return ranked.filter(col("position") <= limit)


def alerts_without_scores(alerts: DataFrame, documents: DataFrame) -> DataFrame:
    """Return alerts with no matching score document for their host within the scoring lookback.

    Each low score is exploded to the minutes in which a run could have alerted on it. This turns
    a range join into an equi-join and avoids a cross product of a busy host's alerts and documents.
    """
    join_keys = ["hostname", "feature", "score", "minute"]
    max_alert_score = alerts.select(F.max("score")).scalar()
    candidate_scores = (
        documents.select("hostname", "ts", unpivot_feature_sets("score"))
        .filter(col("score") <= max_alert_score)
        .withColumn("age", explode(lit(list(range(SCORING_MINUTES + 1)))))
        .select(
            "hostname", "feature_set", "score", add_seconds("ts", col("age") * MINUTE)
        )
        .toDF(*join_keys)
        .distinct()
    )
    return (
        alerts.groupBy("hostname", "feature", "score", "datetime")
        .agg(count("*").alias("n_copies"))
        .withColumn("minute", minute_of("datetime"))
        .join(candidate_scores, join_keys, "left_anti")
        .drop("minute")
    )


def alert_metric_context(
    alerts: DataFrame, documents: DataFrame, since: datetime
) -> DataFrame:
    """Return the host's latest document for each relevant metricset as of each alert.

    This as-of join unions alerts and documents into one timeline per series and forward-fills the
    latest document, so an alert matches at most one document per metricset.
    """
    is_all = col("feature") == ALL
    relevant_metricsets = when(is_all, lit(list(METRICSETS))).otherwise(
        array("feature")
    )
    alert_events = (
        alerts.filter(col("datetime") >= timestamp_literal(since))
        .selectExpr("hostname", "datetime AS ts", "true AS is_alert", "feature AS name")
        .distinct()
        .withColumn("feature", col("name"))
        .withColumn("feature_set", explode(relevant_metricsets))
    )
    alerting_hosts = alert_events.select("hostname").distinct()
    document_events = select_features(
        restrict_to_hosts(documents, alerting_hosts)
    ).selectExpr(
        *SERIES_KEYS,
        "ts",
        "false AS is_alert",
        "sample_id AS name",
        "struct(ts, sample_id, readings) AS doc",
    )
    timeline = document_events.unionByName(alert_events, allowMissingColumns=True)
    hot_keys = find_hot_keys(timeline, SERIES_KEYS)
    return (
        running_max(timeline, SERIES_KEYS, ["ts", "is_alert", "name"], "doc", hot_keys)
        .filter("is_alert")
        .selectExpr(
            "hostname",
            "feature",
            "ts AS datetime",
            "feature_set AS metricset",
            "running.sample_id AS doc_id",
            "running.ts AS doc_ts",
            "running.readings AS features",
        )
    )


def explain_alerts(
    documents: DataFrame,
    models: DataFrame,
    n_features: int = 3,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return the top features by absolute z-score for each sample scoring below `threshold`."""
    series, matched_models = attach_models(select_features(documents), models)
    scores = score_samples(
        with_all_set(series), matched_models, keep=("sample_id", "readings", "present")
    )
    scalers = matched_models.select(*SERIES_KEYS, "feature_names", "means", "scales")
    alerting_samples = stage(scores.filter(col("score") < threshold))
    ranked_indices_sql = (
        "sort_array(transform(scaled, (z, place) -> struct(-abs(z), place))).place"
    )
    return (
        apply_scaler(alerting_samples, scalers)
        .selectExpr(
            "*",
            f"posexplode(slice({ranked_indices_sql}, 1, {n_features})) AS (rank, place)",
        )
        .selectExpr(
            *SERIES_KEYS,
            "sample_id",
            "rank + 1 AS position",
            "score",
            "feature_names[place] AS feature",
            "readings[slots[place]] AS value",
            "scaled[place] AS z",
        )
    )
