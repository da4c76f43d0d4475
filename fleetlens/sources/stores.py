"""Stores shared by the training and scoring jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetlens.sources.alerts import AlertStores, FileAlertStore, open_alert_store
from fleetlens.sources.models import ModelStore
from fleetlens.sources.place import Place
from fleetlens.sources.scores import ScoreStore
from fleetlens.sources.table import Table


@dataclass(frozen=True)
class Stores:
    """The model, score and alert stores."""

    models: ModelStore
    scores: ScoreStore
    alerts: AlertStores

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        models: str,
        scores: str | Place,
        alerts: Mapping[str, str | Place],
    ) -> Stores:
        """Open the stores at the given locations. A store that does not exist yet reads as empty."""
        alert_stores = {
            name: open_alert_store(spark, storage) for name, storage in alerts.items()
        }
        return cls(ModelStore(spark, models), ScoreStore(spark, scores), alert_stores)

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        alerts: Mapping[str, str | Place] | None = None,
        scores: Place | None = None,
    ) -> Stores:
        """Open the stores at their default paths under `root`, unless `alerts` or `scores` override them."""
        alerts = alerts or {
            name: f"{root}/alerts_{name}" for name in ("main", "mirror")
        }
        return cls.at(spark, f"{root}/models", scores or f"{root}/scores", alerts)

    def tables(self) -> dict[str, Table]:
        """Return the tables of the file-backed stores, keyed by name."""
        tables = {"models": self.models.table, "scores": self.scores.table}
        for name, store in self.alerts.items():
            if isinstance(store, FileAlertStore):
                tables[f"alerts_{name}"] = store.table
        return {name: table for name, table in tables.items() if table.editions}
