"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A staged table is computed once, can be read any number of times, and outlives any executor.
"""

from __future__ import annotations

import contextvars
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetlens.scale.files import TempDirectory
from fleetlens.session import settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_lock = threading.Lock()
_application_dirs: dict[tuple[str, str], str] = {}
_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
    return sc.getCheckpointDir()


def _get_scratch_dir(spark: SparkSession) -> str:
    if scope_dir := _scope.get():
        return scope_dir
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_dirs:
            app_dir = TempDirectory(spark, checkpoint_dir, "fleetlens")
            app_dir.remove_at_exit()
            _application_dirs[cache_key] = app_dir.path
        return _application_dirs[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application ends."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's staged data on exit, so that long-running jobs do not accumulate it."""
    scope_dir = TempDirectory(spark, _get_scratch_dir(spark), "scope")
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def save_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write rows as a new Parquet table and read them back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows to scratch storage and truncate their lineage."""
    return save_table(rows, scratch_path(rows.sparkSession, "stage"))


def save_with_metrics(
    rows: DataFrame, save_fn: Callable[[DataFrame], DataFrame], **facts: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Save rows and compute the aggregate metrics in `facts` in the same pass."""
    if not facts:
        return save_fn(rows), {}
    observation = Observation()
    return (
        save_fn(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in facts.items())
            )
        ),
        observation.get,
    )


def stage_with_metrics(
    rows: DataFrame, **facts: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also return aggregate metrics without running an extra job."""
    return save_with_metrics(rows, stage, **facts)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each step's shuffle files once its output is staged.

    Otherwise Spark keeps them until garbage collection runs on the driver.
    """
    return settings(spark, _SHUFFLE_CLEANUP_CONF)


def stage_with_cleanup(
    spark: SparkSession, pipeline: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of a multi-step pipeline and clean up its intermediate data.

    Each step's shuffle files are deleted once its output is staged. Intermediate tables are
    deleted at the end.
    """
    path = scratch_path(spark, "outcome")
    with scratch_scope(spark), settings(spark, _SHUFFLE_CLEANUP_CONF):
        return save_table(pipeline(), path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. All finish before the first error is raised."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
