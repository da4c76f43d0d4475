"""Read a point-in-time snapshot: a directory with one Parquet table per store.

Snapshots are read-only. Jobs that write use copies in the shared scratch directory.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import training_start
from fleetlens.operators.hosts import active_hosts
from fleetlens.operators.samples import filter_lookback
from fleetlens.scale.limits import small_scan_batches
from fleetlens.scale.scratch import run_concurrently, scratch_path
from fleetlens.sources import schemas
from fleetlens.sources.stores import Stores
from fleetlens.streaming.replay import Replay

# Default reference time for queries, overridden by their `now` parameter.
NOW = datetime(2025, 3, 12, 0, 3, 30, tzinfo=timezone.utc)
HISTORY_START = datetime(2025, 2, 7, tzinfo=timezone.utc)

TABLES = {
    "metric_docs": schemas.DOCUMENTS,
    "metric_feed": schemas.FEED,
    "saved_models": schemas.MODELS,
    "score_docs": schemas.SCORE_DOCUMENTS,
    "alerts_main": schemas.ALERTS,
    "alerts_mirror": schemas.ALERTS,
}


class Snapshot:
    """The tables in `data_dir`, each read with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self._data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read the named table using its schema from `TABLES`."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self._data_dir}/{name}.parquet"
        )

    @property
    def documents(self) -> DataFrame:
        """The full history of metric documents."""
        return self.table("metric_docs")

    @property
    def feed(self) -> DataFrame:
        """Raw JSON lines awaiting ingestion."""
        return self.table("metric_feed")

    @property
    def models(self) -> DataFrame:
        """Models from all previous training runs."""
        return self.table("saved_models")

    @property
    def scores(self) -> DataFrame:
        """Score documents from previous scoring runs."""
        return self.table("score_docs")

    @property
    def alerts(self) -> DataFrame:
        """Alerts from the main store."""
        return self.table("alerts_main")

    def recent_documents(self, now: datetime) -> DataFrame:
        """Return the documents in the lookback window of a training run at `now`."""
        return filter_lookback(self.documents, training_start(now))

    def hosts(self, now: datetime) -> DataFrame:
        """Return the hosts that are active at `now`."""
        return active_hosts(self.documents, now)

    def stores(
        self, *, models: bool = False, scores: bool = False, alerts: bool = False
    ) -> Stores:
        """Create scratch stores. Selected ones are seeded from the snapshot; the rest are empty."""
        stores = Stores.under(self.spark, scratch_path(self.spark, "stores"))
        copy_tasks = []
        if models:
            copy_tasks.append(partial(stores.models.table.append, self.models))
        if scores:
            copy_tasks.append(partial(stores.scores.table.append, self.scores))
        if alerts:
            for name, store in stores.alerts.items():
                copy_tasks.append(partial(store.append, self.table(f"alerts_{name}")))
        with small_scan_batches(self.spark):
            run_concurrently(self.spark, *copy_tasks)
        return stores

    def replay(self, name: str, order_by: str, cycle_rows: int = 0) -> Replay:
        """Return a `Replay` that streams the named table sorted by the `order_by` column."""
        return Replay(self.table(name), TABLES[name], order_by, cycle_rows=cycle_rows)
