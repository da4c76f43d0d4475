"""Fleet-wide estimates from mergeable sketches, which shuffle summaries instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from fleetlens.functions import features
from fleetlens.functions.scores import (
    ANOMALY,
    SCORE_COLUMN_BY_SET,
    unpivot_feature_sets,
)
from fleetlens.functions.times import utc_date, week_of
from fleetlens.policy import CHART_SPANS_DAYS
from fleetlens.registry import FEATURES, FEATURES_BY_SET, METRICSETS


def approx_score_quantiles(
    documents: DataFrame,
    quantiles: Sequence[float] = (0.0007, 0.005, 0.05, 0.5),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate lower-tail score quantiles per feature set and run week.

    Shows which observed score corresponds to the contamination rate.
    """
    probabilities = lit(list(quantiles))
    accuracy = round(1 / rank_error)
    weekly_quantiles = documents.groupBy(week_of("run_day").alias("week_start")).agg(
        count("*").alias("n"),
        *(
            percentile_approx(score_col, probabilities, accuracy).alias(
                f"{name.lower()}_estimates"
            )
            for name, score_col in SCORE_COLUMN_BY_SET.items()
        ),
    )
    return (
        weekly_quantiles.select("week_start", "n", unpivot_feature_sets("estimates"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(
            "week_start",
            "feature_set",
            probabilities[col("place")].alias("q"),
            "n",
            "estimate",
        )
    )


def approx_feature_quantiles(
    documents: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute each metric's daily count, range and approximate p50, p95 and p99 over all hosts."""
    feature_exprs = [
        f"if(metricset = '{name}', get(readings, {slot}), NULL) AS {feature.flat_name}"
        for name in METRICSETS
        for slot, feature in enumerate(FEATURES_BY_SET[name])
    ]
    summaries_sql = ", ".join(
        f"struct('{f.path}' AS feature, count({f.flat_name}) AS n, "
        f"min({f.flat_name}) AS min_value, max({f.flat_name}) AS max_value, "
        f"percentile_approx({f.flat_name}, array(0.5, 0.95, 0.99), {round(1 / rank_error)}) AS p)"
        for f in FEATURES
    )
    return (
        documents.filter(col("metricset").isin(*METRICSETS))
        .withColumn("readings", features.metricset_readings())
        .selectExpr("index_day", *feature_exprs)
        .groupBy("index_day")
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .select("index_day", inline("summaries"))
        .filter("n > 0")
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99")
    )


def approx_anomalous_hosts(
    documents: DataFrame, spans: Sequence[int] = CHART_SPANS_DAYS, log_size: int = 14
) -> DataFrame:
    """Count anomalies and distinct anomalous hosts over trailing windows, per day and feature set.

    Daily sketches are built once and merged for each window. A theta sketch is exact up to
    2 ** log_size hosts; beyond that the default has a standard error below one percent.
    """
    is_anomaly = col("label") == ANOMALY
    daily_sketches = (
        documents.select(
            utc_date("ts").alias("day"), "hostname", unpivot_feature_sets("label")
        )
        .groupBy("day", "feature_set")
        .agg(
            count_if(is_anomaly).alias("n"),
            theta_sketch_agg(when(is_anomaly, xxhash64("hostname")), log_size).alias(
                "hosts"
            ),
        )
    )
    return (
        daily_sketches.withColumn("span_days", explode(lit(list(spans))))
        .withColumn("age", expr("explode(sequence(0, span_days - 1))"))
        .groupBy(date_add("day", "age").alias("day"), "feature_set", "span_days")
        .agg(
            F.sum("n").alias("n_anomalies"),
            theta_sketch_estimate(theta_union_agg("hosts", log_size)).alias(
                "approx_hosts"
            ),
            expr("min(age) = 0 AS has_documents"),
        )
        .filter("has_documents")
        .drop("has_documents")
    )
