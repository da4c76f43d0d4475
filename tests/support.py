"""Shared test helpers for result comparison, Spark settings and fault injection."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from fleetlens.queries.snapshot import TABLES
from fleetlens.scale.files import Location, TempDirectory
from fleetlens.scale.limits import BROADCAST_BYTES, TASK_ROWS
from fleetlens.session import settings
from fleetlens.sources.table import Table


def small_limits(spark: SparkSession, task_rows: int, broadcast_bytes: int = 0):
    """Lower the limits so small inputs take the code paths for hot keys and large lookup tables."""
    return settings(spark, {TASK_ROWS: task_rows, BROADCAST_BYTES: broadcast_bytes})


@contextmanager
def stopped_at(
    owner: object, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Simulate a job crash by injecting an error into `method`, and assert the block raises it."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise OSError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def expect_interrupted_write(table_name: str):
    """Inject and expect a failure when the block moves new files into the given table."""
    path_pattern = re.compile(rf"/{table_name}(\.edition-\d+)?/")
    return stopped_at(
        Location, "move_to", when=lambda _, path: bool(path_pattern.search(f"{path}/"))
    )


@contextmanager
def killed_at(n: int) -> Iterator[list[int]]:
    """Abort the block at file operation `n` without cleanup. Yield the failed operation indices."""
    op_counter, failed_ops = count(), []

    def patch_file_operation(owner: type, method: str):
        original = getattr(owner, method)

        def wrapper(*args):
            if (op_index := next(op_counter)) >= n:
                failed_ops.append(op_index)
                raise InterruptedError
            return original(*args)

        return mock.patch.object(owner, method, wrapper)

    with patch_file_operation(Location, "make_folder"), patch_file_operation(
        Location, "move_to"
    ):
        with patch_file_operation(TempDirectory, "remove"), suppress(InterruptedError):
            yield failed_ops


def read_table_directly(table: Table) -> DataFrame:
    """Read a table's directory with plain Spark, as an external reader like a dashboard would."""
    return table.spark.read.load(table.path, table.place.format)


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Counter]:
    """Count the `jobs` that a block starts, in any thread or stream, and the `rows` they read."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early, so filter out missing stages.
    attempts = map(
        context.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )
    metrics.update(
        jobs=len(job_ids), rows=sum(attempt.inputRecords() for attempt in attempts)
    )


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLES) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
        return pa.table(connection.sql(sql).arrow())


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in (table.select(columns) if columns else table).columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in normalized_columns)), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _contains_floats(value: object) -> bool:
    return (
        any(map(_contains_floats, value))
        if isinstance(value, list)
        else isinstance(value, float)
    )


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so rounding cannot reorder rows with different keys."""
    return [_comparable(value) for value in sorted(row, key=_contains_floats)]


def _comparable(value: object) -> tuple:
    if isinstance(value, (list, dict)):
        items = value.values() if isinstance(value, dict) else value
        return ("list", [_comparable(item) for item in items])
    return ("", 0) if value is None else (type(value).__name__, value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _is_close(list(found.items()), list(wanted.items()))
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
