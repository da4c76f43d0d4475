"""Row replication and salted joins that distribute the fan-out across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from fleetlens.scale.limits import repartition_across_cores, task_rows
from fleetlens.scale.side_table import SideTable

_NUM_SALTS = 32


def repeat_rows(
    df: DataFrame, count_col: str, block_size: int | None = None
) -> DataFrame:
    """Repeat each row `count_col` times with a 0-based `copy` index, in blocks across tasks."""
    block_size = block_size or task_rows(df.sparkSession)
    blocks = df.filter(col(count_col) > 0).withColumn(
        "first_copy", expr(f"explode(sequence(0L, {count_col} - 1, {block_size}))")
    )
    copy_index = expr(
        f"explode(sequence(first_copy, least(first_copy + {block_size}, {count_col}) - 1))"
    )
    return (
        repartition_across_cores(blocks, *blocks.columns)
        .withColumn("copy", copy_index)
        .drop("first_copy")
    )


def salted_join(
    df: DataFrame, table: SideTable, on: Sequence[str], salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join without counting either side, keeping each key's rows spread across partitions.

    A table too large to broadcast is replicated once per salt, which works best when it is much
    smaller than the result. Adaptive query execution splits any partitions that are still skewed.
    """
    if table.is_small:
        return df.join(table.hinted(), list(on), how)
    salted = df.withColumn("salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))
    replicated = table.rows.withColumn(
        "salt", expr(f"explode(sequence(0, {_NUM_SALTS - 1}))")
    )
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")
