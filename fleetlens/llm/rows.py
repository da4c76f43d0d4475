"""Add Python-computed columns to a DataFrame of any schema, using size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BatchFunction = Callable[..., Sequence[pa.Array | Sequence]]

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *replaced: str) -> list[str]:
    """List the columns whose lowercased name is not in `replaced` (Spark is case-insensitive)."""
    return [name for name in df.columns if name.lower() not in replaced]


def with_computed_columns(
    df: DataFrame,
    input_columns: Sequence[Column],
    batch_fn: BatchFunction,
    schema: str,
    batch_bytes: int = 2**20,
) -> DataFrame:
    """Add the columns in `schema` by calling `batch_fn` with one Arrow array per input column.

    Each call receives about `batch_bytes` of the first input column, which must be binary and
    non-null. Spark keeps several off-heap copies of each Arrow batch, so this also sets the
    session's Arrow batch size limit to 8 MB unless one is already configured.
    """
    _limit_arrow_batch_size(df)
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough = columns_except(df, *added_schema.names)
    input_df = df.select(*map(named, passthrough), *input_columns)
    input_df = input_df.toDF(*(f"column_{i}" for i in range(len(input_df.columns))))
    output_schema = StructType([*input_df.schema[: len(passthrough)], *added_schema])
    names = output_schema.names

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(
                batch, batch.column(len(passthrough)), batch_bytes
            ):
                values = batch_fn(*chunk.columns[len(passthrough) :])
                arrays = [
                    pa.array(column, dtype)
                    for column, dtype in zip(values, arrow_types)
                ]
                yield pa.record_batch(
                    [*chunk.columns[: len(passthrough)], *arrays], names
                )
        _release_memory()

    return input_df.mapInArrow(add_columns, output_schema).toDF(
        *passthrough, *added_schema.names
    )


def map_batches(
    df: DataFrame, batch_fn: BatchFunction, schema: str, batch_bytes: int = 8 * 2**20
) -> DataFrame:
    """Like `with_computed_columns`, but return only `batch_fn`'s output, with any row count."""
    _limit_arrow_batch_size(df)
    output_schema = StructType.fromDDL(schema)
    names = output_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, batch.column(0), batch_bytes):
                arrays = list(map(pa.array, batch_fn(*chunk.columns), arrow_types))
                yield from pa.table(arrays, names).to_batches(2**16)
        _release_memory()

    input_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return input_df.mapInArrow(transform_batches, output_schema)


def _limit_arrow_batch_size(df: DataFrame) -> None:
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES, "8m")


def _release_memory() -> None:
    """Release unused Arrow memory so workers reused across tasks don't retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def vectorize_row_function(row_fn: Callable[..., tuple]) -> BatchFunction:
    """Wrap a per-row function as a batch function for `with_computed_columns`."""
    return lambda *inputs: list(
        zip(*map(row_fn, *(column.to_pylist() for column in inputs)))
    )


def _split_batch(
    batch: pa.RecordBatch, content: pa.Array, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(content).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Keep the row with the maximum `content_column` per ID, plus all rows with a null ID.

    The initial check for duplicates shuffles only the IDs.
    """
    has_id = col(id_column).isNotNull()
    if df.where(has_id).groupBy(id_column).count().where("count > 1").count() == 0:
        return df
    max_row = max_by(struct("*"), struct(content_column, to_json(struct("*"))))
    deduplicated = df.where(has_id).groupBy(id_column).agg(max_row.alias("row"))
    return deduplicated.select("row.*").union(df.where(~has_id))


def wrap_in_row_struct(
    df: DataFrame, *columns: Column | str, replaced: Sequence[str] = ()
) -> DataFrame:
    """Nest the input in a `row` struct next to `columns`, avoiding clashes with temporary columns.

    Selecting `row.*` restores the input, minus the `replaced` columns.
    """
    return df.select(
        struct(*map(named, columns_except(df, *replaced))).alias("row"), *columns
    )
