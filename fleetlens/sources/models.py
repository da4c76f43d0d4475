"""The model store: typed Parquet rows, each holding a scaler and its corresponding forest."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lead, when, xxhash64

from fleetlens.functions.times import as_utc, timestamp_literal, utc_date
from fleetlens.operators.scoring import VERSION_KEYS, current_models
from fleetlens.operators.series import SERIES_KEYS
from fleetlens.scale.scratch import run_concurrently
from fleetlens.scale.side_table import SideTable
from fleetlens.sources import schemas
from fleetlens.sources.place import Place
from fleetlens.sources.table import Table

# Keep row groups small: a row can reach 1 MB, and Spark reads thousands of a group's rows per batch.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "2",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary#trees.list.element.threshold.list.element": "false",
}


def with_superseded_at(models: DataFrame) -> DataFrame:
    """Return the version keys of each model and its `superseded_at`, which is null if current."""
    next_trained_at = lead("trained_at").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("trained_at")
    )
    return models.select(*VERSION_KEYS, next_trained_at.alias("superseded_at"))


class ModelStore:
    """Model table partitioned by `run_day`. A run supersedes only the models it retrained.

    Files are bucketed by host and feature set, so samples can be shuffled to their model's bucket.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark,
            Place(path, options=_PARQUET_OPTIONS),
            f"{schemas.MODELS}, n_train bigint, n_flagged bigint, run_day date",
            partition_by="run_day",
            partition_value=utc_date("trained_at"),
            optional=("n_train", "n_flagged"),
            bucket_by=SERIES_KEYS,
        )

    def write_models(
        self,
        models: DataFrame,
        trained_at: datetime | None = None,
        revision: str | None = None,
    ) -> DataFrame:
        """Upsert models by version and read them back.

        Pass `trained_at` for newly fitted models, which are timestamped with it and written without
        repartitioning. For `revision`, see `Table.upsert`.
        """
        if is_newly_fitted := trained_at is not None:
            models = models.withColumn("trained_at", timestamp_literal(trained_at))
        return self.table.upsert(
            models, VERSION_KEYS, grouped=is_newly_fitted, revision=revision
        ).rows

    def write_runs(self, models: DataFrame) -> None:
        """Import historical models with one write per training run (one UTC day)."""
        run_day = utc_date("trained_at")
        days = [day for (day,) in models.select(run_day).distinct().collect()]
        write = partial(self.table.add_missing, keys=VERSION_KEYS)
        write_tasks = (partial(write, models.filter(run_day == day)) for day in days)
        run_concurrently(models.sparkSession, *write_tasks)

    def versions(self, as_of: datetime | None = None) -> DataFrame:
        """Read all model versions, or those trained up to `as_of`, pruning later partitions."""
        if as_of is None:
            return self.table.read()
        last_day = as_utc(as_of).date().isoformat()
        candidates = self.table.read(
            day for day in self.table.partitions() if day <= last_day
        )
        return candidates.filter(col("trained_at") <= timestamp_literal(as_of))

    def read_models(self, as_of: datetime | None = None) -> DataFrame:
        """Return the latest model for each host and feature set, optionally at time `as_of`."""
        return current_models(self.versions(as_of))

    def retire(self, cutoff: datetime | None = None) -> None:
        """Delete all superseded models, or only those superseded at or before `cutoff`.

        Partitions with no retained models are dropped without reading their trees.
        """
        superseded_at = col("superseded_at")
        run_day = utc_date("trained_at")
        is_outdated = (
            superseded_at.isNotNull()
            if cutoff is None
            else superseded_at <= timestamp_literal(cutoff)
        )
        versions = SideTable.measure(
            with_superseded_at(self.versions()),
            checksum=F.sum(
                when(is_outdated, xxhash64(*VERSION_KEYS).cast("decimal(38)"))
            ),
            days=collect_set(run_day),
            days_in_use=collect_set(when(is_outdated, None).otherwise(run_day)),
        )
        if (checksum := versions.facts["checksum"]) is not None:
            outdated = versions.narrow(lambda df: df.filter(is_outdated)).hinted()
            unused_days = set(versions.facts["days"]).difference(
                versions.facts["days_in_use"]
            )
            self.table.republish(
                lambda df: df.join(outdated, list(VERSION_KEYS), "left_anti"),
                f"retire {checksum}",
                without=[day.isoformat() for day in unused_days],
                shuffles=not versions.is_small,
            )
