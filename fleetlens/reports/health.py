"""Fleet-wide health reports built from stored score documents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    nullif,
    session_window,
    struct,
    unix_seconds,
    when,
)

from fleetlens.functions.scores import (
    ANOMALY,
    LABEL_COLUMN_BY_SET,
    SCORE_COLUMN_BY_SET,
    unpivot_feature_sets,
)
from fleetlens.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    timestamp_literal,
    minute_of,
    utc_date,
)
from fleetlens.policy import ALERT_THRESHOLD
from fleetlens.registry import ALL, FEATURE_SETS, METRICSETS
from fleetlens.reports.charts import anomaly_points, worst_per_minute


def latest_host_status(
    documents: DataFrame, now: datetime, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each host's live status: its latest minute, that minute's worst set, and its lag."""
    score_structs = (
        f"struct({score_col} AS score, {i} AS place)"
        for i, score_col in enumerate(SCORE_COLUMN_BY_SET.values())
    )
    sort_key_sql = (
        f"struct(-unix_micros(ts), least({', '.join(score_structs)}) AS worst, ts)"
    )
    score = col("pick.worst.score")
    severity = (
        when(score < threshold, "alert").when(score < 0, "anomaly").otherwise("normal")
    )
    lag_seconds = unix_seconds(minute_of(timestamp_literal(now))) - unix_seconds(
        "pick.ts"
    )
    return (
        documents.groupBy("hostname")
        .agg(expr(f"min({sort_key_sql}) AS pick"))
        .select(
            "hostname",
            "pick.ts",
            lit(list(FEATURE_SETS))[col("pick.worst.place")].alias("worst_set"),
            score.alias("worst_score"),
            severity.alias("severity"),
            floor(lag_seconds / MINUTE).alias("minutes_behind"),
        )
    )


def hourly_score_rollup(documents: DataFrame) -> DataFrame:
    """Roll up each host-minute's lowest score by hour and feature set for long-range dashboards."""
    hour = floor_time("ts", HOUR).alias("hour_start")
    points = worst_per_minute(documents).select(
        "hostname", hour, unpivot_feature_sets("score")
    )
    hourly_host_stats = points.groupBy("hour_start", "feature_set", "hostname").agg(
        count("*").alias("n"),
        F.sum("score").alias("sum"),
        F.min("score").alias("lowest"),
    )
    return hourly_host_stats.groupBy("hour_start", "feature_set").agg(
        F.sum("n").alias("n_points"),
        count("*").alias("n_hosts"),
        expr("count_if(lowest < 0) AS n_anomalous_hosts"),
        (F.sum("sum") / F.sum("n")).alias("mean_score"),
        F.min("lowest").alias("min_score"),
        F.min(struct("lowest", "hostname"))["hostname"].alias("worst_host"),
    )


def anomaly_episodes(documents: DataFrame) -> DataFrame:
    """Sessionize consecutive anomalous minutes per host and feature set.

    Each episode includes its lowest score and when it occurred. Minutes are deduplicated first,
    so the time range bounds the row count per host and feature set.
    """
    anomalous_minutes = (
        anomaly_points(documents)
        .groupBy("hostname", "feature_set", "ts")
        .agg(F.min("score").alias("score"))
    )
    return (
        anomalous_minutes.groupBy(
            "hostname", "feature_set", session_window("ts", "1 minute")
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_minutes"),
            F.min("score").alias("min_score"),
            F.min(struct("score", "ts"))["ts"].alias("worst_ts"),
        )
        .drop("session_window")
    )


def anomaly_patterns(documents: DataFrame) -> DataFrame:
    """Count co-occurring metricset anomalies, and how often ALL is flagged along with them."""
    flagged_metricsets = (
        when(col(LABEL_COLUMN_BY_SET[name]) == ANOMALY, name) for name in METRICSETS
    )
    pattern = coalesce(
        nullif(concat_ws("+", *flagged_metricsets), lit("")), lit("none")
    )
    return (
        worst_per_minute(documents)
        .withColumn("pattern", pattern)
        .groupBy("pattern")
        .agg(
            count("*").alias("n_minutes"),
            count_distinct("hostname").alias("n_hosts"),
            count_if(col(LABEL_COLUMN_BY_SET[ALL]) == ANOMALY).alias("n_all_flagged"),
        )
    )


def threshold_sweep(
    documents: DataFrame, thresholds: Sequence[float] = (0.0, -0.05, -0.1, -0.15, -0.2)
) -> DataFrame:
    """Count the total and peak daily alerts each threshold would have raised per feature set."""
    group_keys = ["feature_set", "threshold"]
    combinations = [
        (name, float(threshold)) for name in FEATURE_SETS for threshold in thresholds
    ]
    alert_count_exprs = (
        f"count_if({SCORE_COLUMN_BY_SET[name]} < {t!r}D) AS n_{i}"
        for i, (name, t) in enumerate(combinations)
    )
    daily_host_counts = (
        worst_per_minute(documents)
        .groupBy("hostname", utc_date("ts").alias("day"))
        .agg(count("*").alias("n_points"), *map(expr, alert_count_exprs))
    )
    # An all-null row ensures every combination appears in the result, even for empty input.
    null_row = documents.sparkSession.range(1).select()
    stack_args = ", ".join(
        f"'{name}', {t!r}D, n_{i}" for i, (name, t) in enumerate(combinations)
    )
    unpivot_sql = (
        f"stack({len(combinations)}, {stack_args}) AS (feature_set, threshold, n)"
    )
    subtotals = (
        daily_host_counts.unionByName(null_row, allowMissingColumns=True)
        .selectExpr("hostname", "day", "n_points", unpivot_sql)
        .groupingSets(
            [[*group_keys, "hostname"], [*group_keys, "day"]],
            *group_keys,
            "hostname",
            "day",
        )
        .agg(F.sum("n_points").alias("n_points"), F.sum("n").alias("n"))
    )
    return subtotals.groupBy(*group_keys).agg(
        expr("sum(if(day IS NULL, 0, n_points)) AS n_points"),
        expr("sum(if(day IS NULL, 0, n)) AS n_alerts"),
        expr("count_if(hostname IS NOT NULL AND n > 0) AS n_hosts"),
        expr("max(if(day IS NULL, 0, n)) AS peak_day_alerts"),
    )
