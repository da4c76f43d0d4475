"""Conversions between NumPy matrices and the Arrow tables that Spark passes to tasks."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa


def flatten_lists(lists: pa.ListArray) -> np.ndarray:
    """Flatten a list array, converting null elements to NaN. The lists must be non-null."""
    offsets = lists.offsets.to_numpy()
    return lists.values[offsets[0] : offsets[-1]].to_numpy(zero_copy_only=False)


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, with NaN for nulls."""
    flat_chunks = [flatten_lists(chunk) for chunk in column.chunks if len(chunk)]
    return np.concatenate(flat_chunks).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. Inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def with_columns(
    table: pa.Table, columns: Mapping[str, pa.Array | np.ndarray]
) -> pa.Table:
    """Return a Spark-compatible table with `columns` added. Matrices become array columns."""
    result = {**dict(zip(table.column_names, table.columns)), **columns}
    return pa.table(
        {name: _to_spark_compatible(values) for name, values in result.items()}
    )


def _to_spark_compatible(
    values: pa.ChunkedArray | pa.Array | np.ndarray,
) -> pa.ChunkedArray | pa.Array:
    if isinstance(values, np.ndarray):
        return from_matrix(values) if values.ndim == 2 else pa.array(values)
    if pa.types.is_timestamp(values.type) and values.type.tz:
        # Spark tags input timestamps with the session time zone, but requires UTC in the output.
        return values.cast(pa.timestamp("us", "UTC"))
    return values
