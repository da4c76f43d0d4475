"""Running totals, ranks and exact quantiles over groups of any size.

A window function sorts a whole group in one task. Hot groups are range-partitioned instead:
each range is aggregated independently, then offset by the total of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, lit, spark_partition_id, when

from fleetlens.scale.hot_keys import HotKeys
from fleetlens.scale.scratch import stage
from fleetlens.scale.side_table import SideTable

Order = Sequence[Column | str]
Aggregate = Callable[[str], Column]


def _cumulative_window(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _running_aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    agg_fn: Aggregate,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "running": agg_fn(value_col).over(_cumulative_window(window)),
            "total": agg_fn(value_col).over(
                _cumulative_window(window, Window.unboundedFollowing)
            ),
        }
    )


def _running_aggregate_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    agg_fn: Aggregate,
    merge_expr: str,
) -> DataFrame:
    # Range boundaries are sampled. Stage the result so that a retry sees the same boundaries.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    staged_df = stage(partitioned_df.withColumn("part", spark_partition_id()))
    offset_window = Window.partitionBy(*keys).orderBy("part")
    offsets = SideTable.measure(
        staged_df.groupBy(*keys, "part")
        .agg(agg_fn(value_col).alias("subtotal"))
        .select(
            *keys,
            "part",
            agg_fn("subtotal")
            .over(_cumulative_window(offset_window, -1))
            .alias("before"),
            agg_fn("subtotal")
            .over(_cumulative_window(offset_window, Window.unboundedFollowing))
            .alias("total"),
        )
    )
    local_window = _cumulative_window(
        Window.partitionBy(*keys, "part").orderBy(*order_by)
    )
    return (
        staged_df.withColumn("running", agg_fn(value_col).over(local_window))
        .join(offsets.hinted(), [*keys, "part"])
        .withColumn("running", expr(merge_expr))
        .drop("part", "before")
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    hot_keys: HotKeys | None,
    agg_fn: Aggregate,
    merge_expr: str,
) -> DataFrame:
    if hot_keys is None:
        return _running_aggregate_by_window(df, keys, order_by, value_col, agg_fn)
    regular_df, hot_df = hot_keys.stage_apart(df, order_by[-1])
    return _running_aggregate_by_window(
        regular_df, keys, order_by, value_col, agg_fn
    ).unionByName(
        _running_aggregate_by_range(
            hot_df, keys, order_by, value_col, agg_fn, merge_expr
        )
    )


_SUM_MERGE_EXPR = "coalesce(before, 0) + running"


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Add `running`, the cumulative sum of `value_col` within each group, and the group `total`.

    Keys must not be null, and `order_by` must uniquely identify each row within a group.
    """
    return _running_aggregate(
        df, keys, order_by, value_col, hot_keys, F.sum, _SUM_MERGE_EXPR
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Add `running`, the cumulative maximum of `value_col` within each group."""
    return _running_aggregate(
        df, keys, order_by, value_col, hot_keys, F.max, "greatest(before, running)"
    ).drop("total")


def global_running_sum(df: DataFrame, order_by: Order, value_col: str) -> DataFrame:
    """Like `running_sum`, with the whole table as one group."""
    return _running_aggregate_by_range(
        df, [], order_by, value_col, F.sum, _SUM_MERGE_EXPR
    )


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and the group size `n_rows`."""
    numbered_df = running_sum(
        df.withColumn("one", lit(1)), keys, order_by, "one", hot_keys
    )
    return numbered_df.drop("one").withColumnsRenamed(
        {"running": "position", "total": "n_rows"}
    )


def with_positions_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Like `with_positions`, when any group may be hot. The input is read twice."""
    numbered_df = _running_aggregate_by_range(
        df.withColumn("one", lit(1)), keys, order_by, "one", F.sum, _SUM_MERGE_EXPR
    )
    return numbered_df.drop("one").withColumnsRenamed(
        {"running": "position", "total": "n_rows"}
    )


def exact_quantile(value_col: str, quantile: Column) -> Column:
    """Return an aggregate expression for the linearly interpolated quantile of `value_col`.

    Expects one row per distinct value in each group, with `running_sum` applied to their counts.
    """
    index = quantile * (col("total") - 1)
    lower = F.min(when(col("running") > floor(index), col(value_col)))
    upper = F.min(when(col("running") > ceil(index), col(value_col)))
    return lower + (upper - lower) * F.min(index - floor(index))
