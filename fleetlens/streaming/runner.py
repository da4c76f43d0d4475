"""Utilities for reading streams and running streaming queries."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from contextlib import suppress
from dataclasses import dataclass
from datetime import timedelta
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.policy import CYCLE_SECONDS
from fleetlens.scale.files import Location
from fleetlens.scale.scratch import scratch_scope
from fleetlens.session import settings
from fleetlens.sources.editions import VersionSupersededError
from fleetlens.sources.table import Table

log = logging.getLogger(__name__)

# For state that can outgrow the heap: keep it on disk and checkpoint only each batch's changelog.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A restart replays every changelog since the last snapshot. An availableNow query ends before Spark
# takes a background snapshot, so each task takes one on commit and then unloads its state store.
_EAGER_SNAPSHOT_CONF = {
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": 1,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


class MicroBatch(NamedTuple):
    """Micro-batch metadata. Only the first batch after a start can be a retry (`may_repeat`)."""

    number: int
    may_repeat: bool

    def append(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Append this batch's rows to a table exactly once. Only a possible retry reads the table."""
        if not self.may_repeat:
            with suppress(VersionSupersededError):
                table.append(df)
                return
        table.add_missing(df, keys)


def to_watermark_delay(delay: timedelta) -> str:
    """Format the time that a group's state must stay open for late rows as a watermark delay."""
    return f"{math.ceil(delay.total_seconds())} seconds"


def report_dropped_rows(query: StreamingQuery) -> None:
    """Log a warning if the watermark dropped late rows in the query's last micro-batch."""
    operators = query.lastProgress.stateOperators if query.lastProgress else []
    if n_dropped := sum(operator.numRowsDroppedByWatermark for operator in operators):
        log.warning(
            "stream %s: %d rows were read too late to count", query.id, n_dropped
        )


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, then report rows dropped in its last micro-batch."""
    query.awaitTermination()
    report_dropped_rows(query)


def read_stream(
    spark: SparkSession, path: str, schema: str, max_bytes: int | None = 2**30
) -> DataFrame:
    """Stream the Parquet files arriving under `path`, up to roughly `max_bytes` per trigger."""
    rate_limit_options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return spark.readStream.load(
        path, "parquet", schema, recursiveFileLookup=True, **rate_limit_options
    )


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Read the latest committed state of a query's last stateful operator: keys, then values.

    Safe to call from any process, even while the query runs. Returns None before the first commit.
    """
    if not Location(spark, checkpoint).children("commits/[0-9]*"):
        return None
    state_df = spark.read.load(checkpoint, "statestore").select("key.*", "value.*")
    # Values are named after their aggregate function; Spark resolves duplicate names to the last one.
    if len(set(state_df.columns)) < len(state_df.columns):
        raise ValueError(
            f"the state in {checkpoint} has ambiguous columns: {state_df.columns}"
        )
    return state_df


@dataclass(frozen=True)
class Runner:
    """Runs a query from a checkpoint: indefinitely, or with `drain` until its input is exhausted.

    `disorder` is how far out of order rows may be read, relative to their arrival time.
    `partitions` overrides the session's shuffle partitions, which are sized for a month of data
    rather than a micro-batch. Rows finalized by the watermark are emitted in the next micro-batch;
    `prompt` triggers one even when there is no new data.
    """

    checkpoint: str
    drain: bool = False
    cycle_seconds: int = CYCLE_SECONDS
    disorder: timedelta = timedelta(minutes=5)
    partitions: int | None = None
    prompt: bool = True

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, MicroBatch], object],
        output_mode: str = "append",
        conf: Mapping[str, object] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` per micro-batch and cleans up what it stages.

        After a restart, Spark reprocesses the unfinished micro-batch; see `MicroBatch`.
        """
        batch_counter, query_future = count(), Future()

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_first = next(batch_counter) == 0
            if not is_first:
                report_dropped_rows(query_future.result())
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, MicroBatch(batch_id, may_repeat=is_first))

        writer = df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
        if self.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.cycle_seconds} seconds")
        # The query keeps a copy of the session configuration that it starts with.
        with settings(df.sparkSession, self._settings() | dict(conf or {})):
            query_future.set_result(writer.start(checkpointLocation=self.checkpoint))
        return query_future.result()

    def start_holding(
        self, df: DataFrame, process_batch: Callable[[DataFrame, MicroBatch], object]
    ) -> StreamingQuery:
        """Like `start`, for queries that buffer rows in RocksDB until the watermark passes them."""
        conf = {**ROCKSDB_STATE_CONF, _NO_DATA_BATCHES_KEY: self.prompt}
        return self.start(
            df, process_batch, conf=conf | _EAGER_SNAPSHOT_CONF if self.drain else conf
        )

    def _settings(self) -> dict[str, object]:
        # No-data micro-batches only matter for jobs that buffer rows until the watermark passes.
        overrides: dict[str, object] = {_NO_DATA_BATCHES_KEY: False}
        if self.partitions:
            overrides["spark.sql.shuffle.partitions"] = self.partitions
        return overrides
