"""Batches of rows to write to a store, with the time range that bounds the duplicate check."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros

from fleetlens.functions.times import utc_date
from fleetlens.scale.scratch import stage_with_metrics


@dataclass(frozen=True)
class Batch:
    """Staged rows, with the distinct UTC `days` of their `time` column as sorted ISO dates."""

    rows: DataFrame
    time: str
    days: list[str]
    facts: Mapping[str, Any]

    @classmethod
    def stage(cls, df: DataFrame, time_col: str, **extra_metrics: Column) -> Batch:
        """Stage `df`, computing its days, time range and any extra metrics in the same pass."""
        staged_df, metrics = stage_with_metrics(
            df,
            days=collect_set(utc_date(time_col).cast("string")),
            first=F.min(unix_micros(time_col)),
            last=F.max(unix_micros(time_col)),
            **extra_metrics,
        )
        return cls(staged_df, time_col, sorted(metrics["days"]), metrics)

    def derive(self, df: DataFrame, time_col: str) -> Batch:
        """Return a batch for `df` that reuses this batch's days and metrics without staging.

        `df` should be cheap to compute from this batch, and its timestamps must come from it.
        """
        return replace(self, rows=df, time=time_col)

    def spans(self) -> Column:
        """Return a predicate for the batch's time range, which lets scans skip row groups."""
        bounds = (lit(self.facts[name]).cast("bigint") for name in ("first", "last"))
        return col(self.time).between(*map(timestamp_micros, bounds))
