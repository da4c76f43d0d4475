"""Join a large fact table to a lookup table with one or a few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, xxhash64

from fleetlens.scale.hot_keys import HotKeys, find_hot_keys
from fleetlens.scale.side_table import SideTable

# More keys than this would cause too many Bloom filter false positives.
_MAX_FILTER_KEYS = 10_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the result by key replaces several joins with one pre-aggregated shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def lookup_join(
    fact_df: DataFrame,
    lookup: SideTable,
    on: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `fact_df` (the left side) to a lookup table without sending a hot key to one task.

    A small lookup table is broadcast. Otherwise, fact rows are first counted per key. Hot-key rows
    are then sharded by `salt_col`, a column that varies within a key, and only the lookup rows for
    those keys are replicated.
    """
    hot_keys = None if lookup.is_small else find_hot_keys(fact_df, on)
    return sharded_join(
        fact_df,
        lookup.rows if hot_keys else lookup.hinted(),
        on,
        hot_keys,
        salt_col,
        how,
    )


def sharded_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None,
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Like `lookup_join`, for a lookup table of any size and precomputed `hot_keys`."""
    if hot_keys is None:
        return fact_df.join(lookup_df, list(on), how)
    replicated_df = hot_keys.replicate(lookup_df).hint("merge")
    return (
        hot_keys.scatter(fact_df, salt_col)
        .join(replicated_df, [*on, "shard"], how)
        .drop("shard")
    )


def measure_keys(keys: DataFrame) -> SideTable:
    """Stage a table of keys with its row count `n` and an order-independent `checksum`.

    A single bigint key column also gets a `span` metric holding its minimum and maximum.
    """
    checksum = F.sum(xxhash64(*keys.columns).cast("decimal(38)"))
    metrics = {"n": count("*"), "checksum": checksum}
    if [dtype for _, dtype in keys.dtypes] == ["bigint"]:
        metrics["span"] = array(F.min(*keys.columns), F.max(*keys.columns))
    return SideTable.measure(keys, **metrics)


def prune_keys(df: DataFrame, keys: SideTable) -> SideTable:
    """If `keys` is too large to broadcast, keep those found in `df`. Only keys are shuffled."""
    return (
        keys
        if keys.is_small
        else measure_keys(filter_by_keys(df.select(keys.rows.columns), keys))
    )


def filter_by_keys(df: DataFrame, keys: SideTable) -> DataFrame:
    """Keep the rows that match keys from `measure_keys`, shuffling only for very large key sets.

    Up to a few thousand string IDs are pushed down to the scan, which skips row groups using their
    statistics or Bloom filters. For any number of bigint keys, the min/max range is pushed down.
    """
    key_cols, dtypes = zip(*keys.rows.dtypes)
    if dtypes == ("string",) and keys.is_small and keys.facts["n"] <= _MAX_FILTER_KEYS:
        # Hex literals need no escaping, and all IDs reach the JVM in a single call.
        hex_rows = keys.rows.dropna().select(F.hex(*key_cols)).collect()
        literals = [f"string(X'{hex_value}')" for (hex_value,) in hex_rows]
        return df.filter(
            f"{key_cols[0]} IN ({', '.join(literals)})" if literals else "false"
        )
    if key_range := keys.facts.get("span"):
        df = df.filter(col(*key_cols).between(*key_range))
    return df.join(keys.hinted(), list(key_cols), "left_semi").select(df.columns)
