"""Lookup tables that are broadcast only after their size has been measured."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from fleetlens.scale.files import Location
from fleetlens.scale.limits import broadcast_bytes
from fleetlens.scale.scratch import (
    save_with_metrics,
    save_table,
    scratch_path,
    stage_with_metrics,
)

# Disable compression so that the file size reflects the actual data size.
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class SideTable:
    """A staged table of known size, such as the host list or the scalers of all series."""

    rows: DataFrame
    is_small: bool
    facts: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def measure(cls, rows: DataFrame, **facts: Column) -> SideTable:
        """Stage the table, compute the metrics in `facts`, and check if it can be broadcast."""
        spark = rows.sparkSession
        path = scratch_path(spark, "side")
        staged_df, metrics = save_with_metrics(
            rows, partial(save_table, path=path, **_UNCOMPRESSED_OPTIONS), **facts
        )
        return cls(
            staged_df,
            Location(spark, path).n_bytes() <= broadcast_bytes(spark),
            metrics,
        )

    @classmethod
    def weigh(cls, rows: DataFrame, row_bytes: Column, **facts: Column) -> SideTable:
        """Like `measure`, for tables that are often large: stage compressed and sum `row_bytes`."""
        staged_df, metrics = stage_with_metrics(rows, n_bytes=F.sum(row_bytes), **facts)
        return cls(
            staged_df,
            (metrics["n_bytes"] or 0) <= broadcast_bytes(rows.sparkSession),
            metrics,
        )

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> SideTable:
        """Filter, project or aggregate the table; the measured size stays an upper bound."""
        return replace(self, rows=transform(self.rows))

    def select(self, *columns: str) -> SideTable:
        """Select columns, optionally with SQL aliases."""
        return self.narrow(lambda rows: rows.selectExpr(*columns))

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast hint if small, or a sort-merge join hint otherwise.

        If the other side of the join may have hot keys, use `joins.lookup_join` instead.
        """
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")
