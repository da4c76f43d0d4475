"""Evaluate saved models on synthetic incidents of known magnitude, as real ones are unlabeled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from fleetlens.operators.samples import select_features
from fleetlens.operators.scoring import attach_models, score_samples
from fleetlens.operators.series import SERIES_KEYS
from fleetlens.policy import ALERT_THRESHOLD
from fleetlens.scale.ordering import running_sum
from fleetlens.scale.scratch import stage


def evaluate_detection(
    documents: DataFrame, models: DataFrame, shifts: Sequence[int] = (1, 3, 6)
) -> DataFrame:
    """Measure how well each latest metricset model detects synthetic incidents at each `shift`.

    An incident is a sample with every metric raised by `shift` times the model's standard
    deviation. Returns flagged and alert counts for both original samples and incidents, plus
    `auc`: the probability that an incident scores below an original, with ties counting half.
    AUC is computed from ranks rather than pairwise comparisons. Scores are rounded to nine
    decimals for comparison. No results are persisted.
    """
    nonzero_shifts = sorted(set(shifts) - {0})
    column_by_shift = {0: "original"} | {
        shift: f"planted_{i}" for i, shift in enumerate(nonzero_shifts)
    }
    series, matched_models = attach_models(select_features(documents), models)
    scores = score_samples(
        series, matched_models, keep=(), shifts=list(column_by_shift)
    )
    score_counts = scores.groupBy(*SERIES_KEYS, F.round("score", 9).alias("score")).agg(
        *(
            count_if(col("shift") == shift).alias(count_col)
            for shift, count_col in column_by_shift.items()
        )
    )
    if series.hot:
        # Hot and non-hot series are read separately, so stage to avoid scoring every sample twice.
        score_counts = stage(score_counts)

    # Rank the original samples once and reuse the ranking for all shifts.
    ranked = running_sum(score_counts, SERIES_KEYS, ["score"], "original", series.hot)
    n_samples = F.sum("original")
    originals_above = expr("total - running + original / 2")

    def count_below(threshold: float, count_col: str) -> Column:
        return F.sum(when(col("score") < threshold, col(count_col)).otherwise(0))

    def build_shift_metrics(shift: int) -> Column:
        synthetic_col = column_by_shift[shift]
        return struct(
            lit(shift).alias("shift"),
            n_samples.alias("n"),
            count_below(0.0, "original").alias("n_flagged_original"),
            count_below(0.0, synthetic_col).alias("n_flagged_planted"),
            count_below(ALERT_THRESHOLD, "original").alias("n_alerts_original"),
            count_below(ALERT_THRESHOLD, synthetic_col).alias("n_alerts_planted"),
            (F.sum(col(synthetic_col) * originals_above) / F.pow(n_samples, 2)).alias(
                "auc"
            ),
        )

    metrics = ranked.groupBy(*SERIES_KEYS).agg(
        array(*map(build_shift_metrics, column_by_shift)).alias("by_shift")
    )
    return metrics.select(*SERIES_KEYS, inline("by_shift")).filter("shift != 0")
