"""Replay a stored table through a streaming job in arrival order, for backfills or testing."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fleetlens.scale.files import Location
from fleetlens.scale.scratch import scratch_path
from fleetlens.streaming.runner import Runner, await_termination, read_stream

StreamingJob = Callable[[DataFrame, Runner], StreamingQuery]

_ROWS_PER_CORE = 1_000_000
_MIN_ROWS_PER_FILE = 10_000
_MAX_BATCHES = 600


class Replay:
    """A table split by `arrival_col` into consecutive batches of roughly equal size.

    The batch count starts at `min_batches` and increases as the table outgrows the cluster, up to
    one batch per `cycle_rows` rows: a job that reads all models in each micro-batch needs batch
    sizes that scale with the fleet. Rows with a null arrival time go into the first batch.
    """

    def __init__(
        self,
        rows: DataFrame,
        schema: str,
        arrival_col: str,
        min_batches: int = 3,
        cycle_rows: int = 0,
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = schema
        self._folder = scratch_path(self._spark, "replay")
        n_cores = self._spark.sparkContext.defaultParallelism
        self.runner = Runner(
            f"{self._folder}/checkpoint", disorder=timedelta(), partitions=n_cores
        )

        probabilities = ", ".join(f"{n / _MAX_BATCHES}D" for n in range(_MAX_BATCHES))
        quantiles_expr = f"percentile_approx(bigint({arrival_col}), array({probabilities}), {_MAX_BATCHES})"
        n_rows, quantiles = rows.selectExpr("count(*)", quantiles_expr).first()
        target_batches = max(
            min_batches, math.ceil(n_rows / max(_ROWS_PER_CORE * n_cores, cycle_rows))
        )
        n_batches = min(target_batches, _MAX_BATCHES) if quantiles else 1
        self._cuts = sorted(
            {quantiles[n * _MAX_BATCHES // n_batches] for n in range(1, n_batches)}
        )

        rows_per_file = max(
            math.ceil(n_rows / (n_batches * n_cores)), _MIN_ROWS_PER_FILE
        )
        batched_df = rows.withColumn("delivery", self._delivery_of(arrival_col))
        writer = batched_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{self._folder}/pending", partitionBy="delivery")

    def run(self, job: StreamingJob) -> None:
        """Run the job to completion after delivering each batch, resuming from its checkpoint."""
        runner = replace(self.runner, drain=True)
        for batch_id in range(len(self._cuts) + 1):
            if self._deliver(batch_id):
                await_termination(job(self._stream(), runner))

    def run_without_restart(
        self, job: StreamingJob, publish: Callable[[Column], object], time_col: str
    ) -> None:
        """Run a single query across all batches, publishing related rows in sync with them.

        Before each batch, `publish` receives a predicate that limits `time_col` to its range.
        """
        runner = replace(self.runner, cycle_seconds=0)
        query = None
        try:
            for batch_id in range(len(self._cuts) + 1):
                publish(self._delivery_of(time_col) == batch_id)
                if self._deliver(batch_id):
                    query = query or job(self._stream(), runner)
                    # The first call may return based on a file listing from before the batch arrived.
                    query.processAllAvailable()
                    query.processAllAvailable()
        finally:
            if query:
                query.stop()

    def _delivery_of(self, column: str) -> Column:
        batch_id_exprs = (
            f"if(bigint({column}) > {boundary}, {n}, 0)"
            for n, boundary in enumerate(self._cuts, 1)
        )
        return expr(f"array_max(array({', '.join(['0', *batch_id_exprs])}))")

    def _deliver(self, batch_id: int) -> bool:
        pending_dir = Location(
            self._spark, f"{self._folder}/pending/delivery={batch_id}"
        )
        return pending_dir.move_to(f"{self._folder}/inbox/{batch_id}")

    def _stream(self) -> DataFrame:
        # No byte limit: batches are already bounded, and rows are ordered only across batches.
        return read_stream(
            self._spark, f"{self._folder}/inbox", self._schema, max_bytes=None
        )
