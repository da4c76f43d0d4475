"""Distributed prefix scan with a user-defined associative function, for sequences of any length."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from fleetlens.functions.arrow import to_matrix, with_columns
from fleetlens.scale.limits import task_rows
from fleetlens.scale.scratch import stage_with_metrics

MergeFunction = Callable[[np.ndarray, np.ndarray], Sequence[float]]


def to_state_array(state: pa.ListScalar) -> np.ndarray | None:
    """Convert an Arrow state to the NumPy array passed to user functions, or None if null."""
    return np.array(state.as_py(), float) if state.is_valid else None


def prefix_scan(
    states_df: DataFrame, keys: Sequence[str], index_col: str, merge_fn: MergeFunction
) -> DataFrame:
    """Compute each row's exclusive prefix (`before`) and its key's fully merged state (`whole`).

    Input rows hold the keys, a 0-based `index_col` and `state`. `before` is null at a key's first
    index. Each task reduces one block of rows. Block totals are scanned recursively and joined
    back, so the total work is linear and the work per task is bounded.
    """

    def merge_states(left: np.ndarray | None, right: np.ndarray) -> np.ndarray:
        return right if left is None else np.array(merge_fn(left, right), float)

    def reduce_block(block: pa.Table) -> pa.Table:
        total = reduce(merge_states, to_matrix(block.sort_by(index_col)["state"]))
        return with_columns(
            block.select([*keys, "block"]).slice(0, 1), {"state": total[None]}
        )

    def scan_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(index_col)
        initial_state = to_state_array(block["before"][0])
        total = to_state_array(block["whole"][0])
        *prefixes, final_state = accumulate(
            [initial_state, *to_matrix(block["state"])], merge_states
        )
        result_cols = {
            "before": pa.array(prefixes, pa.list_(pa.float64())),
            "whole": np.tile(final_state if total is None else total, (len(block), 1)),
        }
        return with_columns(block.select([*keys, index_col]), result_cols)

    block_size = max(task_rows(states_df.sparkSession), 2)
    block_keys = [*keys, "block"]
    states_df, metrics = stage_with_metrics(states_df, last=F.max(index_col))
    blocks_df = states_df.withColumn("block", expr(f"{index_col} div {block_size}"))
    if (metrics["last"] or 0) < block_size:
        null_state = lit(None).cast("array<double>")
        blocks_df = blocks_df.withColumns({"before": null_state, "whole": null_state})
    else:
        totals_df = blocks_df.groupBy(*block_keys).applyInArrow(
            reduce_block, blocks_df.select(*block_keys, "state").schema
        )
        prefixes_df = prefix_scan(
            totals_df.withColumnRenamed("block", index_col), keys, index_col, merge_fn
        )
        blocks_df = blocks_df.join(
            prefixes_df.withColumnRenamed(index_col, "block"), block_keys
        )
    schema = blocks_df.select(*keys, index_col, "before", "whole").schema
    return blocks_df.groupBy(*block_keys).applyInArrow(scan_block, schema)
