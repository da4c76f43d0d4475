"""Size limits that control how work is partitioned and executed. They never affect results."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import settings

TASK_ROWS = "spark.fleetlens.taskRows"
BROADCAST_BYTES = "spark.fleetlens.broadcastBytes"
STEP_FILES = "spark.fleetlens.stepFiles"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_READER_BATCH = "spark.sql.parquet.columnarReaderBatchSize"
_MIN_SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that one task processes without splitting.

    The default fits two rows per minute for 30 days.
    """
    return int(spark.conf.get(TASK_ROWS, "100000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured, uncompressed size."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def max_hash_join_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size per task of a hash join's build side.

    A hash join avoids sorting the other side.
    """
    return 8 * broadcast_bytes(spark)


def files_per_step(spark: SparkSession) -> int:
    """Return the approximate number of files read in each step of a long-running copy.

    An interruption loses at most one step's work.
    """
    return int(
        spark.conf.get(STEP_FILES, str(32 * spark.sparkContext.defaultParallelism))
    )


def task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    configured = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS
    )
    return max(int(configured), spark.sparkContext.defaultParallelism)


def small_scan_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure scans to use small reader batches and more tasks than cores.

    Forest model rows are hundreds of times larger than other rows, and their size on disk is a
    poor estimate of their processing cost.
    """
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    return settings(spark, {_READER_BATCH: 128, _MIN_SCAN_PARTITIONS: n_tasks})


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys for a CPU-bound step, using a fixed count that AQE will not coalesce."""
    return df.repartition(task_count(df.sparkSession), *keys)
