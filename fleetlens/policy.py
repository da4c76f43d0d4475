"""Monitoring settings, used as defaults for job arguments."""

from __future__ import annotations

from dataclasses import dataclass

TRAINING_DAYS = 30
TRAINING_WEEKDAYS = ("Sun", "Wed")
SCORING_MINUTES = 5
CYCLE_SECONDS = 30
ALERT_THRESHOLD = -0.1
RETENTION_DAYS = 120
CHART_SPANS_DAYS = (7, 15, 30)
WORKLIST_HOSTS = 10_000
FETCH_ROWS = 50_000


@dataclass(frozen=True)
class ForestParams:
    """Isolation forest hyperparameters. Training is deterministic for the same seed and samples."""

    n_trees: int = 100
    max_samples: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.max_samples < 1:
            raise ValueError("a forest needs at least one tree of at least one sample")
