"""Detect hot keys, whose groups are too large for one task, and shard them to mitigate skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, pmod, xxhash64

from fleetlens.scale.copies import repeat_rows, salted_join
from fleetlens.scale.limits import task_rows
from fleetlens.scale.scratch import stage, stage_with_metrics
from fleetlens.scale.side_table import SideTable

# A model can be a megabyte in size, so cap the number of copies that a single task makes.
_COPIES_PER_TASK = 256
_MAX_FILTER_KEYS = 256


@dataclass(frozen=True)
class HotKeys:
    """Keys with oversized groups, and the number of shards (`n_shards`) that each needs."""

    keys: tuple[str, ...]
    shards: SideTable
    most_shards: int

    @cached_property
    def _is_hot(self) -> Column | None:
        """A predicate matching the hot keys, or None if there are too many.

        Spark pushes it down below earlier shuffles. String keys are also listed as hex literals
        so that scans can skip row groups.
        """
        key_hash = xxhash64(*self.keys)
        keys_df = self.shards.rows.dropna()
        string_keys = [
            key for key, dtype in keys_df.select(*self.keys).dtypes if dtype == "string"
        ]
        key_rows = keys_df.select(key_hash, *map(F.hex, string_keys)).take(
            _MAX_FILTER_KEYS + 1
        )
        if len(key_rows) > _MAX_FILTER_KEYS:
            return None
        predicate = expr(" AND ".join(f"{key} IS NOT NULL" for key in self.keys))
        for key, hex_values in zip(string_keys, [*zip(*key_rows)][1:]):
            literals = ", ".join(
                f"string(X'{hex_value}')" for hex_value in sorted({*hex_values})
            )
            predicate &= expr(f"{key} IN ({literals})")
        return predicate & key_hash.isin([row[0] for row in key_rows])

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to hot-key rows if a predicate is available; otherwise return all rows."""
        return df if self._is_hot is None else df.filter(self._is_hot)

    def stage_apart(self, df: DataFrame, salt_col: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into regular-key rows and hot-key rows, staging only the latter."""
        if self._is_hot is not None:
            return df.filter(~self._is_hot), stage(df.filter(self._is_hot))
        regular_df, hot_df = (
            salted_join(df, self.shards, self.keys, salt_col, how).select(df.columns)
            for how in ("left_anti", "left_semi")
        )
        return regular_df, stage(hot_df)

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add a `shard` column: 0 for regular keys, and a hash of `salt_col` for hot keys."""
        shard = coalesce(pmod(xxhash64(salt_col), "n_shards"), lit(0))
        joined_df = salted_join(df, self.shards, self.keys, salt_col, "left")
        return joined_df.withColumn("shard", shard).drop("n_shards")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate a key's lookup rows, such as its models, once per `shard`."""
        joined_df = df.join(self.shards.hinted(), list(self.keys), "left").fillna(
            {"n_shards": 1}
        )
        shard_ids = expr("explode(sequence(0L, n_shards - 1))")
        fits_one_task = col("n_shards") <= _COPIES_PER_TASK
        replicated_df = joined_df.filter(fits_one_task).withColumn("shard", shard_ids)
        if self.most_shards > _COPIES_PER_TASK:
            fanout_df = repeat_rows(
                joined_df.filter(~fits_one_task), "n_shards", _COPIES_PER_TASK
            )
            replicated_df = replicated_df.unionByName(
                fanout_df.withColumnRenamed("copy", "shard")
            )
        return replicated_df.drop("n_shards")


def hot_keys_from_sizes(
    sizes: SideTable, keys: Sequence[str], size_col: str
) -> HotKeys | None:
    """Return the keys whose `size_col` exceeds the per-task row limit, or None if none do.

    If `sizes.facts` holds the maximum size under the same name, ruling out hot keys needs no job.
    """
    limit = task_rows(sizes.rows.sparkSession)
    oversized = sizes.narrow(lambda df: df.filter(col(size_col) > limit))
    if (sizes.facts.get(size_col, math.inf) or 0) <= limit or oversized.rows.isEmpty():
        return None
    n_shards = ceil(F.max(size_col) / limit).alias("n_shards")
    shards = SideTable.measure(oversized.rows.groupBy(*keys).agg(n_shards))
    return HotKeys(tuple(keys), shards, shards.rows.agg(F.max("n_shards")).first()[0])


def stage_counts(
    counts_df: DataFrame, keys: Sequence[str], size_col: str
) -> tuple[DataFrame, HotKeys | None]:
    """Stage an aggregation with per-key sizes in `size_col`, and return it with its hot keys."""
    staged_df, metrics = stage_with_metrics(counts_df, **{size_col: F.max(size_col)})
    return staged_df, hot_keys_from_sizes(
        SideTable(staged_df, is_small=False, facts=metrics), keys, size_col
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Count rows per key and return the keys above the per-task row limit, or None."""
    oversized_df = (
        df.groupBy(*keys).count().filter(col("count") > task_rows(df.sparkSession))
    )
    return hot_keys_from_sizes(SideTable.measure(oversized_df), keys, "count")
